SELECT table_name, instrument_id, session, count(DISTINCT part_date) AS n_dates,
       min(part_date) AS first_date, max(part_date) AS last_date
FROM stored_dates GROUP BY ALL
