WITH {{catalog}}, {{bars}}
SELECT instrument_id, session, date, ts_event, symbol, open, high, low, close, volume FROM bars
