-- The fourth quarters and full years that follow from the other four figures of their year.
WITH years AS (
    SELECT kind, owner, item, fiscal_year,
           max(original_value) FILTER (fiscal_period = 'Q1') AS q1,
           max(original_value) FILTER (fiscal_period = 'Q2') AS q2,
           max(original_value) FILTER (fiscal_period = 'Q3') AS q3,
           count(*) FILTER (fiscal_period IN ('Q4', 'FY')) AS closing
    FROM owner_quarters WHERE flow GROUP BY ALL
    HAVING q1 + q2 + q3 IS NOT NULL AND closing = 1
)
SELECT l.* REPLACE ('Q4_' || fiscal_year AS header, 'Q4' AS fiscal_period,
                    make_date(fiscal_year, 12, 31) AS period_date,
                    original_value - q1 - q2 - q3 AS original_value, 'Derived-Q4' AS filing_type)
FROM owner_quarters l JOIN years USING (kind, owner, item, fiscal_year)
WHERE l.fiscal_period = 'FY'
UNION ALL
SELECT l.* REPLACE ('FY_' || fiscal_year AS header, 'FY' AS fiscal_period,
                    q1 + q2 + q3 + original_value AS original_value, 'Derived-FY' AS filing_type)
FROM owner_quarters l JOIN years USING (kind, owner, item, fiscal_year)
WHERE l.fiscal_period = 'Q4'
