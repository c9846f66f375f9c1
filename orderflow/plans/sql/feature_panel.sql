WITH {{wide}}, {{sheets}},
v AS (SELECT dataset_id, series_id, date, max(value) AS value
      FROM (SELECT * FROM wide_long UNION ALL BY NAME SELECT * FROM sheets_long) GROUP BY ALL),
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS place FROM (SELECT DISTINCT date FROM v)),
grid AS (SELECT dataset_id, series_id, date, place FROM (SELECT DISTINCT dataset_id, series_id FROM v), calendar),
latest AS (SELECT g.*, v.date AS source_date, v.value AS raw
           FROM grid g ASOF LEFT JOIN v ON g.dataset_id = v.dataset_id AND g.series_id = v.series_id AND g.date > v.date),
level AS (SELECT dataset_id, series_id, date, place, CASE WHEN date - source_date <= 7 THEN source_date END AS source_date,
                 CASE WHEN date - source_date <= 7 THEN raw END AS raw
          FROM latest),
raws AS (SELECT dataset_id, series_id, date, 'level' AS transform, source_date, raw FROM level
         UNION ALL
         SELECT a.dataset_id, a.series_id, a.date, 'change_5', a.source_date, a.raw - b.raw
         FROM level a LEFT JOIN level b ON a.dataset_id = b.dataset_id AND a.series_id = b.series_id AND b.place = a.place - 5)
SELECT dataset_id, series_id, date, transform, source_date, raw,
       CASE WHEN raw IS NOT NULL AND count(raw) OVER w >= 20 AND min(raw) OVER w < max(raw) OVER w
            THEN greatest(-3, least(3, (raw - avg(raw) OVER w) / stddev_samp(raw) OVER w)) END AS value
FROM raws
WINDOW w AS (PARTITION BY dataset_id, series_id, transform ORDER BY date ROWS 251 PRECEDING)
