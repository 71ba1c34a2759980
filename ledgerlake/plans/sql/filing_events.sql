-- The days on which each company filed periodic reports.
SELECT symbol, filed, count(DISTINCT accn) AS filings
FROM accepted_facts JOIN company_directory USING (cik)
GROUP BY ALL
