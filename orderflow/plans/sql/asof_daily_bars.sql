WITH {{catalog}}, {{bars}}, {{sheets}},
s AS (SELECT date AS d, max(value) AS v FROM sheets_long WHERE series_id = 'SPX|close' GROUP BY date),
b AS (SELECT *, CAST(timezone('America/New_York', bar_time) AS DATE) - 1 AS k
      FROM minute_bars WHERE instrument_id = 'ES'),
m AS (SELECT b.*, (SELECT max(d) FROM s WHERE s.d <= b.k) AS daily_date FROM b)
SELECT m.instrument_id, m.session, m.date, m.bar_time, m.symbol, m.open, m.high, m.low, m.close, m.volume,
       m.tick_count, m.daily_date, s.v AS daily_value
FROM m LEFT JOIN s ON s.d = m.daily_date
