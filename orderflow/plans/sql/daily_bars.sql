WITH {{catalog}}, {{bars}}
SELECT instrument_id, session, date, symbol,
       arg_min(open, bar_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(tick_count) AS BIGINT) AS tick_count,
       count(*) AS n_minutes
FROM minute_bars GROUP BY instrument_id, session, date, symbol
