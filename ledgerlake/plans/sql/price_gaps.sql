WITH steps AS (
    SELECT *, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_date FROM daily_closes
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days_missing,
       100 * any_value(daily_return) AS jump_pct
FROM steps JOIN (SELECT DISTINCT date AS day FROM daily_closes) ON day > previous_date AND day < date
GROUP BY symbol, date
