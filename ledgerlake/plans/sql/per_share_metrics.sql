WITH counts AS (
    SELECT cik, header, max(original_value) AS shares
    FROM filing_lines JOIN chart_items USING (item) WHERE calc_role = 'shares' GROUP BY ALL
), years AS (
    SELECT *, net_income / shares AS earnings
    FROM key_figures JOIN counts USING (cik, header) WHERE fiscal_period = 'FY' AND shares > 0
), earlier AS (
    SELECT cik, currency, fiscal_year + 1 AS fiscal_year, shares AS old_shares,
           earnings AS old_earnings
    FROM years
)
SELECT cik, fiscal_year, currency, shares, earnings AS earnings_per_share,
       equity / shares AS book_value_per_share, (cash - debt) / shares AS net_cash_per_share,
       (operating_cash - capex) / shares AS free_cash_flow_per_share,
       100 * (shares - old_shares) / old_shares AS shares_change,
       100 * (earnings - old_earnings) / nullif(abs(old_earnings), 0) AS earnings_per_share_growth
FROM years LEFT JOIN earlier USING (cik, currency, fiscal_year)
