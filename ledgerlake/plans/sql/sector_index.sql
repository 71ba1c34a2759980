SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM (
    SELECT sector, date, count(*) AS members, count(*) FILTER (daily_return > 0) AS advancers,
           avg(daily_return) AS mean_return
    FROM daily_closes JOIN company_directory USING (symbol)
    WHERE sector IS NOT NULL AND daily_return IS NOT NULL
    GROUP BY ALL
)
