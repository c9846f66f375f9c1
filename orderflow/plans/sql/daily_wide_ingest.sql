WITH {{wide}}
SELECT dataset_id, date, series_id, value, year FROM wide_long
