WITH {{sheets}}
SELECT series_id FROM (VALUES ('VIX|last'), ('SPX|close'), ('SPX|volume'), ('DXY|volume'), ('CL1|close'),
                              ('NKY|close'), ('EMPTY|last')) AS req(series_id)
WHERE series_id NOT IN (SELECT series_id FROM sheets_long)
