WITH deliveries AS (
    SELECT DISTINCT file_path, modified_at,
           regexp_extract(file_path, '(20\d{2})[-_]?(\d{2})[-_]?(\d{2})[^/]*$', ['y', 'm', 'd']) AS day,
           regexp_replace(regexp_replace(file_path, '\.r[0-9]+\.', '.'), '(20\d{2})[-_]?(\d{2})[-_]?(\d{2})', '\1\2\3') AS name
    FROM (SELECT * FROM raw_files UNION ALL SELECT * FROM late_files)
    WHERE file_bytes > 0 AND dataset_kind = 'trades'
),
pairs AS (
    SELECT TRY_CAST(day.y || '-' || day.m || '-' || day.d AS DATE) AS file_date,
           lag(file_path) OVER (PARTITION BY name ORDER BY modified_at, file_path) AS old_path, file_path AS new_path
    FROM deliveries WHERE day.y <> ''
),
prints AS (SELECT * FROM tape_trades UNION ALL BY NAME SELECT * FROM late_trades),
contents AS (
    SELECT source_file, coalesce(sequence, -1) AS sequence, sum(coalesce(size, 0)) AS size,
           list_sort(list((ts_event, ts_recv, symbol, price, size, side, flags)::VARCHAR)) AS versions
    FROM (SELECT DISTINCT source_file, sequence, ts_event, ts_recv, symbol, price, size, side, flags FROM prints)
    GROUP BY ALL
),
old AS (SELECT p.new_path, c.* FROM pairs p JOIN contents c ON c.source_file = p.old_path),
new AS (SELECT p.new_path, c.* FROM pairs p JOIN contents c ON c.source_file = p.new_path WHERE p.old_path IS NOT NULL),
changes AS (
    SELECT new_path, count(*) FILTER (WHERE old.sequence IS NULL) AS added, count(*) FILTER (WHERE new.sequence IS NULL) AS removed,
           count(*) FILTER (WHERE old.versions <> new.versions) AS corrected, count(*) FILTER (WHERE old.versions = new.versions) AS unchanged,
           sum(coalesce(new.size, 0) - coalesce(old.size, 0)) AS size_change
    FROM old FULL JOIN new USING (new_path, sequence) GROUP BY new_path
)
SELECT file_date, old_path, new_path, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed, coalesce(corrected, 0) AS corrected,
       coalesce(unchanged, 0) AS unchanged, CAST(coalesce(size_change, 0) AS BIGINT) AS size_change
FROM pairs LEFT JOIN changes USING (new_path) WHERE old_path IS NOT NULL
