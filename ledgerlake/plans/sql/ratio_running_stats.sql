SELECT symbol, item, header, period_date, value, avg(value) OVER series AS running_mean,
       CASE WHEN row_number() OVER series > 3 THEN avg(value) OVER recent END AS mean_4,
       CASE WHEN row_number() OVER series > 3 THEN stddev_samp(value) OVER recent END AS volatility_4
FROM ratio_load
WINDOW series AS (PARTITION BY symbol, item ORDER BY period_date),
       recent AS (PARTITION BY symbol, item ORDER BY period_date ROWS 3 PRECEDING)
