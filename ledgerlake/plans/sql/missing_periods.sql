WITH present AS (
    SELECT DISTINCT cik, item,
           fiscal_year * 4 + coalesce(try_cast(fiscal_period[2] AS INT), 4) - 1 AS quarter_no
    FROM filing_lines
    WHERE original_value IS NOT NULL AND fiscal_period IN ('Q1', 'Q2', 'Q3', 'Q4', 'FY')
), stretches AS (
    SELECT cik, item, quarter_no + 1 AS low,
           lead(quarter_no) OVER (PARTITION BY cik, item ORDER BY quarter_no) - 1 AS high
    FROM present WHERE cik IN (SELECT cik FROM present WHERE quarter_no % 2 = 0)
)
SELECT cik, item, 'Q' || (low % 4 + 1) || '_' || (low // 4) AS first_missing,
       'Q' || (high % 4 + 1) || '_' || (high // 4) AS last_missing, high - low + 1 AS quarters_missing
FROM stretches
WHERE high >= low
