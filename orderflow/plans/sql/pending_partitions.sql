WITH {{catalog}}, {{bars}}
SELECT DISTINCT instrument_id, session, date FROM bars
EXCEPT
SELECT instrument_id, session, part_date FROM stored_dates WHERE table_name = 'bars_1m'
