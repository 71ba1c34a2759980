WITH RECURSIVE passes AS (
    SELECT sector, screener_metric, count(*) AS total, 0 AS rounds, list(metric_value) AS remaining
    FROM screener_long GROUP BY sector, screener_metric
    UNION ALL
    SELECT sector, screener_metric, total, rounds + 1,
           [x FOR x IN remaining IF abs(x - mean) <= reach] AS inside
    FROM (
        SELECT *, list_avg(remaining) AS mean, 3 * list_stddev_samp(remaining) + 1e-12 AS reach
        FROM passes WHERE len(remaining) > 1
    )
    WHERE len(inside) < len(remaining)
)
SELECT DISTINCT ON (sector, screener_metric) sector, screener_metric, len(remaining) AS kept,
       total - kept AS removed, rounds, list_avg(remaining) AS clipped_mean,
       list_stddev_samp(remaining) AS clipped_deviation
FROM passes
ORDER BY rounds DESC
