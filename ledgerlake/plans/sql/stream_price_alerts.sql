SELECT symbol, date, close, ln(close / previous) AS log_return,
       stddev_samp(log_return) OVER year_before AS deviation
FROM daily_closes
WINDOW year_before AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
QUALIFY count(log_return) OVER year_before = 252 AND deviation > 0 AND abs(log_return) > 3 * deviation
