WITH {{sheets}},
split AS (SELECT date, split_part(series_id, '|', 1) AS prefix, split_part(series_id, '|', 2) AS field, value
          FROM sheets_long),
m AS (SELECT r.instrument_id, s.* FROM split s JOIN instrument_refs r ON r.daily_prefix = s.prefix)
SELECT instrument_id, date,
       max(value) FILTER (WHERE field = 'open') AS open,
       max(value) FILTER (WHERE field = 'high') AS high,
       max(value) FILTER (WHERE field = 'low') AS low,
       coalesce(max(value) FILTER (WHERE field = 'close'), max(value) FILTER (WHERE field = 'last')) AS close,
       max(value) FILTER (WHERE field = 'volume') AS volume
FROM m GROUP BY instrument_id, date
