-- Positive closes with the symbol's previous one and the return on it.
SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous,
       close / previous - 1 AS daily_return
FROM daily_bars
WHERE close > 0
