WITH {{catalog}}, {{trades}}
SELECT instrument_id, sequence, ts_event, symbol, date, is_rth FROM valid_trades
