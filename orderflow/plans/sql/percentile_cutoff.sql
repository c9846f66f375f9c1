WITH {{catalog}}, {{trades}}
SELECT instrument_id, session, quantile_cont(size, 0.99) AS cutoff, count(*) AS n_events
FROM events
WHERE date BETWEEN DATE '2023-12-04' AND DATE '2024-02-05' AND ts_event < TIMESTAMPTZ '2024-02-05 00:00:00+00'
GROUP BY ALL
