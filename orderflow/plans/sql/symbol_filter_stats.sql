SELECT count(*) AS rows_before, count(DISTINCT symbol) AS symbols_before,
       count(*) FILTER (WHERE regexp_matches(symbol, '^(?:ES|NQ)') AND NOT regexp_matches(symbol, '-')) AS rows_after,
       count(DISTINCT symbol) FILTER (WHERE regexp_matches(symbol, '^(?:ES|NQ)') AND NOT regexp_matches(symbol, '-'))
           AS symbols_after
FROM second_bars
