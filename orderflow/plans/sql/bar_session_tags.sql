WITH {{catalog}}, {{bars}}
SELECT instrument_id, ts_event, symbol, volume, date, is_rth FROM tagged_bars
