WITH filed AS (
    SELECT cik, count(*) AS n, max(filed_date) AS last_filed FROM filing_lines GROUP BY ALL
), published AS (
    SELECT symbol, count(*) AS n, max(period_date) AS last_ratio FROM ratio_load GROUP BY ALL
), traded AS (
    SELECT symbol, count(*) AS n, max(date) AS last_close FROM daily_closes GROUP BY ALL
)
SELECT symbol, sector, coalesce(filed.n, 0) AS filed_lines, last_filed,
       coalesce(published.n, 0) AS ratio_values, last_ratio, coalesce(traded.n, 0) AS closes,
       last_close, filed.n + published.n + traded.n IS NOT NULL AS is_complete
FROM company_directory
LEFT JOIN filed USING (cik) LEFT JOIN published USING (symbol) LEFT JOIN traded USING (symbol)
