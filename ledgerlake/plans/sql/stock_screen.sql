WITH candidates AS (
    SELECT *, rank() OVER (PARTITION BY sector ORDER BY pe_ratio) AS value_rank,
           rank() OVER (PARTITION BY sector ORDER BY roe DESC) AS quality_rank
    FROM (
        PIVOT (SELECT symbol, sector, screener_metric, metric_value FROM screener_long)
        ON screener_metric IN ('market_cap', 'pe_ratio', 'debt_to_equity', 'roe')
        USING max(metric_value)
    )
    WHERE sector IS NOT NULL AND market_cap >= 100000000 AND pe_ratio > 0
      AND debt_to_equity BETWEEN 0 AND 2 AND roe IS NOT NULL
)
SELECT sector,
       row_number() OVER (PARTITION BY sector ORDER BY value_rank + quality_rank, symbol) AS place,
       symbol, pe_ratio, roe, value_rank, quality_rank
FROM candidates
QUALIFY place <= 10
