WITH filed AS (
    SELECT symbol, item, fiscal_year, original_value AS filed_value
    FROM filing_lines JOIN company_directory USING (cik)
    WHERE fiscal_period = 'FY' AND original_value IS NOT NULL
), paged AS (
    SELECT DISTINCT ON (symbol, item, fiscal_year) symbol, item, fiscal_year,
           original_value AS page_value
    FROM statement_page_decode JOIN item_name_resolution ON raw_name = title
    WHERE fiscal_period = 'FY' AND item IN (SELECT item FROM concept_map)
    ORDER BY page_id, entry_key, column_no
)
SELECT *, CASE WHEN page_value IS NULL THEN 'filing_only' WHEN filed_value IS NULL THEN 'page_only'
               WHEN 200 * abs(filed_value - page_value) <= abs(filed_value) THEN 'match'
               ELSE 'differs' END AS status
FROM filed FULL JOIN paged USING (symbol, item, fiscal_year)
WHERE symbol IN (SELECT symbol FROM filed INTERSECT SELECT symbol FROM paged)
