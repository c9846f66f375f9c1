WITH {{catalog}}, {{bars}}
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS rank, symbol
FROM (SELECT DISTINCT symbol FROM bars WHERE session = 'FULL' AND symbol IS NOT NULL ORDER BY symbol LIMIT 30) s
