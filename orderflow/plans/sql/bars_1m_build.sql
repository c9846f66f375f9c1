WITH {{catalog}}, {{bars}}
SELECT * FROM minute_bars
