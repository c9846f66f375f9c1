WITH {{catalog}}, {{bars}},
w AS (SELECT *, timezone('UTC', make_timestamp((epoch_us(bar_time) // 300000000) * 300000000)) AS win
      FROM minute_bars)
SELECT instrument_id, session, date, win AS bar_time, symbol,
       arg_min(open, bar_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(tick_count) AS INTEGER) AS tick_count
FROM w GROUP BY instrument_id, session, date, win, symbol
