SELECT cik, header, period_date, currency, assets, assets - liabilities - equity AS gap,
       CASE WHEN gap IS NULL THEN 'incomplete' WHEN 1000 * abs(gap) <= abs(assets) THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM key_figures
WHERE assets IS NOT NULL
