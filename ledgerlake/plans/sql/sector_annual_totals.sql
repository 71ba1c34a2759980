SELECT sector, item, fiscal_year, count(*) AS filers, sum(value) AS total_usd,
       median(value) AS median_usd, first(cik ORDER BY value DESC, cik) AS leader_cik
FROM usd_conversion
JOIN (SELECT DISTINCT ON (cik) cik, sector FROM company_directory ORDER BY symbol) USING (cik)
WHERE fiscal_period = 'FY' AND value IS NOT NULL AND NOT rate_missing AND original_currency <> 'SHARES'
GROUP BY ALL
