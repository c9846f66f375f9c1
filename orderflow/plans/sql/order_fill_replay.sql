WITH {{catalog}}, {{trades}},
prints AS (
    SELECT t.*, r.tick_size,
           sum(size) OVER w AS traded, first_value(price) OVER w AS arrival_price
    FROM trades t JOIN instrument_refs r USING (instrument_id)
    WHERE session = 'RTH' AND size > 0 AND symbol NOT LIKE '%-%'
    WINDOW w AS (PARTITION BY t.instrument_id, date, symbol ORDER BY ts_event, sequence NULLS FIRST, price, size
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
steps AS (
    SELECT p.*, s.order_size, least(s.order_size, traded // 10) AS held,
           least(s.order_size, traded // 10) - least(s.order_size, (traded - size) // 10) AS fill
    FROM prints p CROSS JOIN (SELECT unnest([10, 50, 200, 1000]) AS order_size) s
)
SELECT instrument_id, date, symbol, CAST(order_size AS BIGINT) AS order_size, arrival_price,
       CAST(sum(fill) AS BIGINT) AS filled,
       CASE WHEN sum(fill) > 0 THEN sum(fill * price) / sum(fill) END AS avg_price,
       CAST(sum(fill * round((price - arrival_price) / tick_size)) AS BIGINT) AS slippage_ticks,
       min(ts_event) FILTER (WHERE held = order_size) AS done_at
FROM steps
GROUP BY instrument_id, date, symbol, order_size, arrival_price
