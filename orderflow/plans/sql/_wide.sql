wide_long AS (
    SELECT 'daily_wide' AS dataset_id, obs_date AS date, series_id, value, CAST(year(obs_date) AS INTEGER) AS year
    FROM (UNPIVOT daily_wide
          ON vix_close, dxy_close, ust10y_yield, ust2y_yield, spx_close, wti_close, gold_close, hy_oas,
             fed_funds, eurusd, nky_close, be10y, move_index, copper_close
          INTO NAME series_id VALUE value) u
    WHERE value IS NOT NULL AND NOT isnan(value)
)
