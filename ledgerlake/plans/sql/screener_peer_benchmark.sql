SELECT symbol, screener_metric, sector, industry, metric_value,
       CASE WHEN sector IS NOT NULL THEN median(metric_value) OVER branch END AS sector_median,
       CASE WHEN industry IS NOT NULL THEN median(metric_value) OVER trade END AS industry_median,
       CASE WHEN industry IS NOT NULL THEN count(*) OVER trade END AS industry_peers,
       metric_value - industry_median AS gap_to_industry,
       CASE WHEN industry IS NOT NULL THEN percent_rank() OVER (trade ORDER BY metric_value) END
           AS industry_percentile
FROM screener_long
WINDOW trade AS (PARTITION BY screener_metric, industry),
       branch AS (PARTITION BY screener_metric, sector)
