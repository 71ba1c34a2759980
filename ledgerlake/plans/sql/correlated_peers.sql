WITH moves AS (
    SELECT symbol, date, daily_return AS r, industry, market_cap_group
    FROM daily_closes JOIN company_directory USING (symbol) WHERE daily_return IS NOT NULL
), pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol, count(*) AS common_days, corr(a.r, b.r) AS correlation
    FROM moves a JOIN moves b USING (industry, market_cap_group, date)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING common_days >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer_symbol) AS place,
       peer_symbol, common_days, correlation
FROM pairs
QUALIFY place <= 3
