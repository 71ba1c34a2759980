WITH years AS (
    SELECT *, operating_cash - capex AS free_cash_flow FROM key_figures WHERE fiscal_period = 'FY'
), earlier AS (
    SELECT cik, currency, fiscal_year + 1 AS fiscal_year, free_cash_flow AS previous FROM years
)
SELECT cik, fiscal_year, currency, free_cash_flow,
       free_cash_flow / nullif(revenue, 0) AS free_cash_flow_margin,
       100 * (free_cash_flow - previous) / nullif(abs(previous), 0) AS free_cash_flow_growth,
       net_income / nullif(revenue, 0) AS profit_margin,
       current_assets - current_liabilities AS working_capital, cash - debt AS net_cash
FROM years LEFT JOIN earlier USING (cik, currency, fiscal_year)
