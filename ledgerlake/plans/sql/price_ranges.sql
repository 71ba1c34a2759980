WITH ranges AS (
    SELECT symbol, date, close, max(close) OVER weeks AS high_52w, min(close) OVER weeks AS low_52w,
           max(close) OVER (PARTITION BY symbol ORDER BY date) AS all_time_high
    FROM daily_closes
    WINDOW weeks AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 363 DAYS PRECEDING)
)
SELECT *, min(date) OVER (PARTITION BY symbol, all_time_high) AS all_time_high_date,
       100 * (1 - close / all_time_high) AS below_high_pct
FROM ranges
