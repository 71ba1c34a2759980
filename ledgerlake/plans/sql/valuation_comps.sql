WITH latest AS (
    SELECT * FROM key_figures WHERE fiscal_period = 'FY'
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fiscal_year DESC) = 1
), priced AS (
    SELECT l.*, symbol, industry, shares, close, close * shares AS market_value,
           if(l.currency = 'USD', 1,
              (SELECT arg_max(rate_to_usd, year_month) FROM fx_rate_load
               WHERE currency_code = l.currency AND year_month <= strftime(l.period_date, '%Y-%m')))
               AS rate
    FROM latest l JOIN per_share_metrics USING (cik, fiscal_year) JOIN company_directory USING (cik)
    JOIN (SELECT symbol, arg_max(close, date) AS close FROM daily_closes GROUP BY ALL) USING (symbol)
), terms AS (
    SELECT *, unnest(['pe', 'ps', 'pb', 'pfcf', 'ev_ebit']) AS multiple,
           unnest([0, 0, 0, 0, debt - cash]) * rate AS claims,
           unnest([net_income, revenue, equity, operating_cash - capex, operating_income]) * rate AS base
    FROM priced
), multiples AS (
    SELECT *, (market_value + claims) / base AS value
    FROM terms WHERE market_value + claims > 0 AND base > 0
)
SELECT m.symbol, m.multiple, m.industry, m.fiscal_year, m.close, m.market_value, m.value,
       count(p.value) AS peers, median(p.value) AS peer_median,
       (peer_median * m.base - m.claims) / m.shares AS implied_price
FROM multiples m
LEFT JOIN multiples p ON p.industry = m.industry AND p.multiple = m.multiple AND p.cik <> m.cik
GROUP BY m.symbol, m.multiple, m.industry, m.fiscal_year, m.close, m.market_value, m.value,
         m.base, m.claims, m.shares
