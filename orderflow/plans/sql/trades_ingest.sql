WITH {{catalog}}, {{trades}}
SELECT instrument_id, session, date, ts_event, ts_recv, symbol, price, size, side, sequence, flags FROM trades
