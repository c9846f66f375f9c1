catalog AS (
    SELECT file_path, dataset_kind,
           TRY_CAST(NULLIF(regexp_extract(fname, '(20\d{2})[-_]?(\d{2})[-_]?(\d{2})', 1), '') || '-'
                    || regexp_extract(fname, '(20\d{2})[-_]?(\d{2})[-_]?(\d{2})', 2) || '-'
                    || regexp_extract(fname, '(20\d{2})[-_]?(\d{2})[-_]?(\d{2})', 3) AS DATE) AS file_date,
           CAST(file_bytes AS BIGINT) AS file_bytes, modified_at
    FROM (SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS fname FROM raw_files) l
    WHERE file_bytes > 0
),
trade_files AS (
    SELECT file_path, file_date FROM (
        SELECT *, row_number() OVER (PARTITION BY file_date ORDER BY modified_at DESC, file_path DESC) AS rn
        FROM catalog WHERE dataset_kind = 'trades' AND file_date IS NOT NULL
    ) x WHERE rn = 1
),
roots AS (
    SELECT instrument_id, symbol_root, rth_tz, rth_start, rth_end, min_size_real, min_size_proxy
    FROM instrument_refs
)
