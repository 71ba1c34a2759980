SELECT symbol, company_name, cik_code,
       CASE WHEN cik_raw IS NULL THEN 'no_cik' WHEN cik IS NULL THEN 'invalid_cik'
            WHEN cik NOT IN (SELECT cik FROM filing_facts) THEN 'not_found'
            ELSE 'no_usable_facts' END AS reason
FROM company_directory ANTI JOIN filing_lines USING (cik)
