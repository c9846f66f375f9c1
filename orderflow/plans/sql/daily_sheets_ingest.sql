WITH {{sheets}}
SELECT dataset_id, date, series_id, value, year FROM sheets_long
