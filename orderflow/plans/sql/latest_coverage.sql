SELECT table_name, session, log_id, derived_id, spec_hash, coverage_start, coverage_end, parquet_path,
       created_at, spec_json
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, session ORDER BY created_at DESC, log_id DESC) AS rn
      FROM coverage_log) x
WHERE rn = 1
