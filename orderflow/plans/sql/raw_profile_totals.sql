WITH {{catalog}}
SELECT 'trades' AS dataset_kind,
       (SELECT count(*) FROM catalog WHERE dataset_kind = 'trades') AS files_matched,
       count(DISTINCT t.source_file) AS files_loaded, count(*) AS total_rows, count(DISTINCT t.symbol) AS n_symbols
FROM tape_trades t WHERE t.source_file IN (SELECT file_path FROM catalog WHERE dataset_kind = 'trades')
UNION ALL
SELECT 'ohlcv-1s',
       (SELECT count(*) FROM catalog WHERE dataset_kind = 'ohlcv-1s'),
       count(DISTINCT b.source_file), count(*), count(DISTINCT b.symbol)
FROM second_bars b WHERE b.source_file IN (SELECT file_path FROM catalog WHERE dataset_kind = 'ohlcv-1s')
