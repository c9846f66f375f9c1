WITH {{catalog}}, {{trades}}
SELECT * FROM events
