-- The star schema with its dimensions looked up, without the surrogate keys.
SELECT symbol, sector, industry, item, statement_type, header, fiscal_year, fiscal_period, value
FROM usd_conversion JOIN company_directory USING (cik)
