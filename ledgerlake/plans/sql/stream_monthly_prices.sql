SELECT symbol, date_trunc('month', date)::DATE AS month_start_date, sector,
       count(*) AS trading_days, avg(close) AS average_close, avg(volume) AS average_volume,
       max(high) - min(low) AS high_low_range
FROM daily_bars JOIN company_directory USING (symbol)
GROUP BY ALL
