WITH troughs AS (
    SELECT DISTINCT ON (symbol) symbol, date AS trough_date, peak, close / peak AS ratio
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM daily_closes)
    WHERE close < peak
    ORDER BY ratio, date
)
SELECT symbol, max(date) FILTER (date < trough_date AND close = peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= peak) AS recovery_date,
       100 * (1 - ratio) AS drawdown_pct
FROM troughs JOIN daily_closes USING (symbol)
GROUP BY symbol, trough_date, ratio
