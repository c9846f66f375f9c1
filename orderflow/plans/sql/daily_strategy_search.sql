-- run columns: luck_p
WITH {{wide}}, {{sheets}},
quotes AS (SELECT r.instrument_id, r.tick_size, s.date, coalesce(max(value) FILTER (WHERE split_part(series_id, '|', 2) = 'close'),
                                                                  max(value) FILTER (WHERE split_part(series_id, '|', 2) = 'last')) AS close
           FROM sheets_long s JOIN instrument_refs r ON r.daily_prefix = split_part(s.series_id, '|', 1) GROUP BY ALL),
steps AS (SELECT *, lead(close) OVER (PARTITION BY instrument_id ORDER BY date) AS next_close FROM quotes WHERE close > 0),
v AS (SELECT series_id, date, max(value) AS value FROM wide_long GROUP BY ALL),
lookbacks AS (SELECT unnest([20, 60, 250])::INT AS lookback),
ranked AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS place FROM v),
means AS (SELECT a.series_id, a.date, l.lookback, a.value, avg(b.value) AS mean, count(*) AS n
          FROM ranked a, lookbacks l, ranked b
          WHERE b.series_id = a.series_id AND b.place BETWEEN a.place - l.lookback + 1 AND a.place GROUP BY ALL),
signals AS (SELECT series_id, date, lookback,
                   CASE WHEN n < lookback OR abs(value - mean) <= 1e-12 * greatest(abs(value), abs(mean)) THEN 0 ELSE sign(value - mean) END AS side
            FROM means),
grid AS (SELECT s.*, t.series_id, t.lookback FROM steps s, (SELECT DISTINCT series_id, lookback FROM signals) t WHERE next_close IS NOT NULL),
held AS (SELECT g.*, coalesce(x.side, 0) AS side
         FROM grid g ASOF LEFT JOIN signals x ON g.series_id = x.series_id AND g.lookback = x.lookback AND g.date > x.date),
results AS (SELECT *, side * (next_close / close - 1)
                      - abs(side - lag(side, 1, 0) OVER (PARTITION BY instrument_id, series_id, lookback ORDER BY date)) * tick_size / close AS result
            FROM held),
sums AS (SELECT *, sum(result) OVER (PARTITION BY instrument_id, series_id, lookback ORDER BY date) AS total FROM results),
falls AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY instrument_id, series_id, lookback ORDER BY date)) - total AS fall FROM sums)
SELECT instrument_id, series_id, lookback, count(*) AS n_days, sum(result) AS total_return,
       CASE WHEN min(result) < max(result) THEN avg(result) / stddev_samp(result) * sqrt(252) END AS sharpe,
       max(fall) AS max_drawdown, NULL::DOUBLE AS luck_p
FROM falls GROUP BY instrument_id, series_id, lookback
