WITH {{sheets}}, counts AS (SELECT series_id, count(*) AS rows FROM sheets_long GROUP BY series_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, series_id) AS INTEGER) AS rank, series_id, rows
FROM counts ORDER BY rows DESC, series_id LIMIT 10
