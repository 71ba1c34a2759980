SELECT symbol, count(*) AS days,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM (
    SELECT symbol, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x
    FROM daily_closes WHERE daily_return IS NOT NULL
)
GROUP BY symbol
HAVING days >= 60
