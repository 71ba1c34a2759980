SELECT symbol, item, header, sector, industry, value,
       CASE WHEN industry IS NOT NULL THEN count(*) OVER trade END AS industry_peers,
       CASE WHEN industry IS NOT NULL THEN avg(value) OVER trade END AS industry_mean,
       CASE WHEN industry IS NOT NULL THEN median(value) OVER trade END AS industry_median,
       CASE WHEN sector IS NOT NULL THEN median(value) OVER branch END AS sector_median,
       CASE WHEN industry IS NOT NULL THEN rank() OVER (trade ORDER BY value DESC) END AS industry_rank
FROM ratio_load
WINDOW trade AS (PARTITION BY item, header, industry), branch AS (PARTITION BY item, header, sector)
