-- Lines with single quarters. The period rules and metrics apply alike to a filer's own lines and
-- to a company's merged lines, so both kinds of owner go through the same statements.
WITH lines AS (
    SELECT *, statement_type IN ('Income Statement', 'Cash Flow Statement', 'Comprehensive Income')
              AS flow
    FROM (
        SELECT 'filer' AS kind, cik AS owner, * EXCLUDE (cik, filed_date, fact_id) FROM filing_lines
        UNION ALL BY NAME
        SELECT 'company' AS kind, symbol AS owner, * EXCLUDE (symbol) FROM statement_lines
    )
    WHERE NOT flow OR original_value IS NOT NULL
)
SELECT l.* REPLACE (l.original_value - coalesce(e.original_value, 0) AS original_value)
FROM lines l
LEFT JOIN lines e
    ON e.flow AND e.kind = l.kind AND e.owner = l.owner AND e.item = l.item
    AND e.fiscal_year = l.fiscal_year
    AND e.fiscal_period = CASE l.fiscal_period WHEN 'Q2' THEN 'Q1' WHEN 'Q3' THEN 'Q2' END
