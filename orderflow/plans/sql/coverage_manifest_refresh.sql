-- run columns: parquet_path, created_at
WITH {{catalog}}, {{bars}}
SELECT 'bars_1m_es' AS derived_id, 'bars_1m' AS table_name, sha256('bars_1m_es|ohlcv_1s_es|ES|bars_1m|v1') AS spec_hash,
       session, min(bar_time) AS coverage_start, max(bar_time) AS coverage_end,
       NULL AS parquet_path, NULL AS created_at
FROM minute_bars WHERE instrument_id = 'ES' GROUP BY session
