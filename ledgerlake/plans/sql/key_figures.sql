WITH templates AS (
    SELECT DISTINCT ON (cik, header) cik, header, fiscal_year, fiscal_period, period_date,
           original_currency AS currency
    FROM discrete_quarters WHERE original_currency <> 'SHARES'
    ORDER BY sort_order_item, item
)
PIVOT (
    SELECT t.*, calc_role, original_value
    FROM templates t JOIN discrete_quarters USING (cik, header) JOIN chart_items USING (item)
    WHERE original_currency = currency
)
ON calc_role IN ('revenue', 'cogs', 'operating_income', 'net_income', 'operating_cash', 'capex',
                 'cash', 'debt', 'current_assets', 'current_liabilities', 'assets', 'liabilities',
                 'equity')
USING sum(original_value)
