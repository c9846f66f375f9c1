WITH {{catalog}}, {{trades}}
SELECT ts_event, symbol, price, size, side FROM events
WHERE instrument_id = 'ES' AND session = 'FULL' AND date BETWEEN DATE '2024-02-05' AND DATE '2024-02-16'
  AND size >= (SELECT min_size_real FROM roots WHERE instrument_id = 'ES')
