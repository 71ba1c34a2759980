WITH merged AS (
    SELECT i.*, if(h.date IS NULL, 'inserted', 'updated') AS action
    FROM incoming_bars i LEFT JOIN price_history_load h ON h.symbol = i.symbol AND h.date = i.date
    UNION ALL
    SELECT symbol, date, open, high, low, close, volume, 'kept'
    FROM price_history_load ANTI JOIN incoming_bars USING (symbol, date)
), days AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous,
           CASE WHEN close > 0 AND previous > 0 THEN ln(close / previous) END AS log_return,
           round_even(close * volume, -1) AS dollar_volume
    FROM merged
)
SELECT symbol, company_name, sector, industry, market_cap_group, country, analyst_rating,
       ma50_vs_200d, date, open, high, low, close, volume, close AS adjusted_close,
       round_even((close - previous) / nullif(previous, 0) * 100, 3) AS change, dollar_volume,
       CASE WHEN count(log_return) OVER past_year = 252
            THEN round_even(stddev_samp(log_return) OVER past_year * sqrt(252), 4)
       END AS volatility_past_year,
       action,
       avg(close) OVER own_month AS average_adjusted_close,
       avg(volume) OVER own_month AS average_volume,
       avg(dollar_volume) OVER own_month AS average_dollar_volume,
       max(high) OVER own_month - min(low) OVER own_month AS monthly_high_low_range_volatility
FROM days JOIN company_directory USING (symbol)
WINDOW past_year AS (PARTITION BY symbol ORDER BY date ROWS 251 PRECEDING),
       own_month AS (PARTITION BY symbol, date_trunc('month', date))
