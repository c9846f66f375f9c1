trade_rows AS (
    SELECT t.*, f.file_date,
           CASE WHEN t.side = 'A' THEN 1 WHEN t.side = 'B' THEN 2 WHEN t.side = 'N' THEN 0
                WHEN regexp_full_match(t.side, '-?[0-9]{1,5}') THEN TRY_CAST(t.side AS SMALLINT) END AS side_code,
           (SELECT r.instrument_id FROM roots r WHERE starts_with(t.symbol, r.symbol_root)
            ORDER BY length(r.symbol_root) DESC LIMIT 1) AS instrument_id
    FROM tape_trades t JOIN trade_files f ON t.source_file = f.file_path
),
valid_trades AS (
    SELECT instrument_id, ts_event, ts_recv, symbol, price, size, CAST(side_code AS SMALLINT) AS side,
           sequence, flags, source_file, file_date,
           CAST(timezone('UTC', ts_event) AS DATE) AS date,
           (isodow(timezone('America/New_York', ts_event)) <= 5
            AND CAST(timezone('America/New_York', ts_event) AS TIME) >= TIME '09:30:00'
            AND CAST(timezone('America/New_York', ts_event) AS TIME) < TIME '16:00:00') AS is_rth
    FROM trade_rows
    WHERE ts_event IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL
      AND side_code IS NOT NULL AND instrument_id IS NOT NULL
),
trades AS (
    SELECT 'FULL' AS session, * FROM valid_trades
    UNION ALL
    SELECT 'RTH' AS session, * FROM valid_trades WHERE is_rth
),
events AS (
    SELECT instrument_id, session, date, ts_event, symbol, price, size,
           CASE WHEN side = 2 THEN 'B' WHEN side = 1 THEN 'S' ELSE 'N' END AS side
    FROM trades WHERE symbol NOT LIKE '%-%'
)
