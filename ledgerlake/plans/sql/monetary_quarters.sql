-- Reported and derived quarters of monetary flow items, numbered consecutively.
SELECT cik, item, header, original_currency, original_value, calc_role,
       fiscal_year * 4 + try_cast(fiscal_period[2] AS INT) AS quarter_no
FROM (SELECT * FROM discrete_quarters UNION ALL SELECT * FROM derived_q4) JOIN chart_items USING (item)
WHERE flow AND fiscal_period IN ('Q1', 'Q2', 'Q3', 'Q4') AND original_currency <> 'SHARES'
