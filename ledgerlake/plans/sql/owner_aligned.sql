-- Half-yearly owners' lines relabelled, and the others' year-end balances under both headers.
WITH rhythm AS (
    SELECT kind, owner, coalesce(list(DISTINCT fiscal_period) FILTER (flow), []) AS periods
    FROM owner_quarters GROUP BY ALL
), lines AS (
    SELECT l.*, list_has_all(periods, ['Q2', 'Q4']) AND NOT list_has_any(periods, ['Q1', 'Q3'])
                AS half_yearly
    FROM owner_quarters l JOIN rhythm USING (kind, owner)
), swaps(half_yearly, fiscal_period, other) AS (
    VALUES (true, 'Q2', 'H1'), (true, 'Q4', 'FY'), (false, 'Q4', 'FY'), (false, 'FY', 'Q4')
), proposed AS (
    SELECT l.* REPLACE (
        other || '_' || fiscal_year AS header,
        if(half_yearly, fiscal_period, other) AS fiscal_period,
        if(half_yearly, filing_type, 'Derived-' || other || '-BS') AS filing_type)
    FROM lines l JOIN swaps USING (half_yearly, fiscal_period)
    WHERE half_yearly OR statement_type = 'Balance Sheet'
)
SELECT * FROM lines WHERE NOT (half_yearly AND fiscal_period IN ('Q2', 'Q4'))
UNION ALL BY NAME
SELECT * FROM proposed ANTI JOIN lines USING (kind, owner, item, header)
