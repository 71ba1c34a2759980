-- Subtotals and ratios, in whole millionths so that rounding half to even is exact.
WITH lines AS (
    SELECT l.*, (original_value::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS amount,
           CASE l.statement_type WHEN 'Income Statement' THEN calc_role END AS income_role,
           CASE l.statement_type WHEN 'Balance Sheet' THEN calc_role END AS balance_role,
           CASE l.statement_type WHEN 'Cash Flow Statement' THEN calc_role END AS cash_role
    FROM owner_reported l LEFT JOIN chart_items USING (item)
), templates AS (
    SELECT kind, owner, header, period_date, original_currency,
           (period_date - INTERVAL 1 YEAR)::DATE AS prior_date
    FROM lines WHERE original_currency <> 'SHARES'
    QUALIFY row_number() OVER (PARTITION BY kind, owner, header ORDER BY sort_order_item, item) = 1
), totals AS (
    SELECT kind, owner, header,
           bool_or(statement_type = 'Income Statement') AS has_income,
           bool_or(statement_type = 'Balance Sheet') AS has_balance,
           sum(amount) FILTER (item = 'Gross Profit') AS gross_profit,
           coalesce(sum(amount) FILTER (income_role = 'revenue'), 0) AS revenue,
           coalesce(sum(amount) FILTER (income_role = 'cogs'), 0) AS cogs,
           coalesce(sum(amount) FILTER (income_role = 'operating_income'), 0) AS operating,
           coalesce(sum(amount) FILTER (income_role = 'interest'), 0) AS interest,
           coalesce(sum(amount) FILTER (income_role = 'net_income'), 0) AS net_income,
           coalesce(sum(amount) FILTER (income_role = 'depreciation'), 0) AS wear,
           coalesce(sum(amount) FILTER (cash_role = 'depreciation'), 0) AS cash_wear,
           coalesce(sum(amount) FILTER (balance_role = 'assets'), 0) AS assets,
           coalesce(sum(amount) FILTER (balance_role = 'equity'), 0) AS equity,
           coalesce(sum(amount) FILTER (balance_role = 'receivables'), 0) AS receivables,
           coalesce(sum(amount) FILTER (balance_role = 'current_assets'), 0) AS liquid,
           coalesce(sum(amount) FILTER (balance_role = 'current_liabilities'), 0) AS due,
           coalesce(sum(amount) FILTER (balance_role = 'inventory'), 0) AS inventory,
           coalesce(sum(amount) FILTER (balance_role = 'cash'), 0) AS cash,
           coalesce(sum(amount) FILTER (balance_role = 'debt'), 0) AS debt
    FROM lines GROUP BY ALL
), priors AS (
    SELECT kind, owner, period_date AS prior_date,
           coalesce(sum(amount) FILTER (balance_role = 'assets'), 0) AS old_assets,
           coalesce(sum(amount) FILTER (balance_role = 'equity'), 0) AS old_equity,
           coalesce(sum(amount) FILTER (balance_role = 'receivables'), 0) AS old_receivables
    FROM (
        SELECT * FROM lines WHERE statement_type = 'Balance Sheet'
        QUALIFY header = max(header) OVER (PARTITION BY kind, owner, period_date, item)
    ) GROUP BY ALL
), periods AS (
    SELECT *
    FROM totals JOIN templates USING (kind, owner, header)
    LEFT JOIN priors USING (kind, owner, prior_date)
), fractions AS (
    SELECT kind, owner, header, period_date, original_currency, unnest([
        ('subtotal', 'Gross Profit', has_income AND gross_profit IS NULL, revenue - cogs, 1000000),
        ('subtotal', 'EBIT', has_income, operating, 1000000),
        ('subtotal', 'EBITDA', has_income, operating + if(cash_wear = 0, wear, cash_wear), 1000000),
        ('subtotal', 'Operating Margin', has_income, operating, revenue),
        ('subtotal', 'Gross Margin', has_income, coalesce(gross_profit, revenue - cogs), revenue),
        ('return', 'Return on Assets (ROA)', has_balance AND net_income <> 0,
         2 * net_income, assets + coalesce(old_assets, assets)),
        ('return', 'Return on Equity (ROE)', has_balance AND net_income <> 0,
         2 * net_income, equity + coalesce(old_equity, equity)),
        ('return', 'Asset Turnover', has_balance AND revenue <> 0,
         2 * revenue, assets + coalesce(old_assets, assets)),
        ('return', 'Accounts Receivable Turnover', has_balance AND revenue <> 0,
         2 * revenue, receivables + coalesce(old_receivables, receivables)),
        ('solvency', 'Interest Coverage Ratio', operating <> 0, operating, interest),
        ('solvency', 'Current Ratio', liquid <> 0, liquid, due),
        ('solvency', 'Quick Ratio', liquid <> 0 AND inventory <> 0, liquid - inventory, due),
        ('solvency', 'Cash Ratio', cash <> 0, cash, due),
        ('solvency', 'Debt to Equity Ratio', debt <> 0, debt, equity),
        ('solvency', 'Debt to Assets Ratio', debt <> 0, debt, assets)
    ]::STRUCT(family TEXT, item TEXT, applies BOOL, n HUGEINT, d HUGEINT)[], recursive := true)
    FROM periods
), divided AS (
    SELECT *, abs(n) * 10000 // abs(d) AS whole, 2 * (abs(n) * 10000 % abs(d)) AS rest
    FROM fractions WHERE applies AND d <> 0
)
SELECT kind, owner, family, header, item,
       CASE WHEN item = 'Gross Profit' THEN n / d
            ELSE sign(n) * sign(d)
                 * (whole + (rest > abs(d) OR rest = abs(d) AND whole % 2 = 1)::INT) / 10000
       END AS original_value,
       period_date, original_currency
FROM divided
