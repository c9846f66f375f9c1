WITH {{catalog}}, {{trades}}, {{bars}}
SELECT 'trades' AS table_name, instrument_id, session, min(ts_event) AS coverage_start, max(ts_event) AS coverage_end,
       count(*) AS row_count FROM trades GROUP BY ALL
UNION ALL
SELECT 'ohlcv_1s', instrument_id, session, min(ts_event), max(ts_event), count(*) FROM bars GROUP BY ALL
