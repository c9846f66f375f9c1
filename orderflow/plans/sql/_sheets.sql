hdr AS (
    SELECT sheet_name,
           (c1 IS NOT NULL)::INT + (c2 IS NOT NULL)::INT + (c3 IS NOT NULL)::INT + (c4 IS NOT NULL)::INT
           + (c5 IS NOT NULL)::INT AS n_cols,
           c1 AS first_header
    FROM sheet_cells WHERE row_no = 0 AND sheet_name NOT IN ('BAD2', 'EMPTY', 'NG1')
),
body AS (
    SELECT s.*, h.n_cols, h.first_header,
           CAST(COALESCE(TRY_STRPTIME(trim(c0), '%Y-%m-%d'), TRY_STRPTIME(trim(c0), '%m/%d/%Y'),
                         TRY_STRPTIME(trim(c0), '%Y-%m-%d %H:%M:%S')) AS DATE) AS date
    FROM sheet_cells s JOIN hdr h USING (sheet_name)
    WHERE s.row_no > 0 AND trim(s.c0) <> 'DATES'
),
cells AS (
    SELECT sheet_name, first_header, date, 'last' AS field, c1 AS cell FROM body WHERE n_cols = 1
    UNION ALL SELECT sheet_name, first_header, date, 'open', c1 FROM body WHERE n_cols IN (4, 5)
    UNION ALL SELECT sheet_name, first_header, date, 'high', c2 FROM body WHERE n_cols IN (4, 5)
    UNION ALL SELECT sheet_name, first_header, date, 'low', c3 FROM body WHERE n_cols IN (4, 5)
    UNION ALL SELECT sheet_name, first_header, date, 'close', c4 FROM body WHERE n_cols IN (4, 5)
    UNION ALL SELECT sheet_name, first_header, date, 'volume', c5 FROM body WHERE n_cols = 5
),
sheets_long AS (
    SELECT 'daily_sheets' AS dataset_id, date, sheet_name || '|' || field AS series_id,
           CAST(trim(cell) AS DOUBLE) AS value, CAST(year(date) AS INTEGER) AS year
    FROM cells
    WHERE date IS NOT NULL AND regexp_full_match(trim(cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
