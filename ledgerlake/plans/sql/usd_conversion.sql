WITH lines AS (
    SELECT l.* EXCLUDE (filed_date, fact_id)
               REPLACE (if(calc_role = 'shares', 'SHARES', original_currency) AS original_currency)
    FROM filing_lines l JOIN chart_items USING (item)
)
SELECT l.*, coalesce(rate_to_usd, 1) AS forex_rate_vs_usd,
       rate_to_usd IS NULL AND original_currency NOT IN ('USD', 'SHARES') AS rate_missing,
       CASE WHEN original_currency = 'SHARES'
                 OR item IN (SELECT metric_name FROM metric_tree WHERE is_ratio) THEN original_value
            ELSE round_even(original_value * forex_rate_vs_usd, -1) END AS value
FROM lines l
LEFT JOIN fx_rate_load
    ON currency_code = original_currency AND year_month = strftime(period_date, '%Y-%m')
