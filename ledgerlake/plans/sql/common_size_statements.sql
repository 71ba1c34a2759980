WITH lines AS (
    SELECT l.*, calc_role,
           CASE WHEN l.statement_type = 'Balance Sheet' THEN 'assets' WHEN flow THEN 'revenue' END
               AS base_role
    FROM discrete_quarters l JOIN chart_items USING (item)
), bases AS (
    SELECT cik, header, original_currency, calc_role AS base_role, sum(original_value) AS base_value
    FROM lines GROUP BY ALL
)
SELECT cik, item, header, statement_type, original_currency, original_value, base_value,
       100 * original_value / base_value AS percent_of_base
FROM lines JOIN bases USING (cik, header, original_currency, base_role)
WHERE original_value IS NOT NULL AND base_value <> 0
