WITH {{wide}}, {{sheets}}, all_long AS (SELECT * FROM wide_long UNION ALL SELECT * FROM sheets_long)
SELECT dataset_id, count(*) AS rows, count(DISTINCT series_id) AS n_series, min(date) AS first_date,
       max(date) AS last_date
FROM all_long GROUP BY dataset_id
