SELECT symbol, company_name, sector, industry, market_cap_group, country, analyst_rating,
       ma50_vs_200d, cik_code, cik IS NOT NULL AS cik_valid
FROM company_directory
WHERE sector = 'Utilities'
