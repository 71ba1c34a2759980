WITH earnings AS (
    SELECT * FROM accepted_facts JOIN chart_items USING (item)
    WHERE calc_role = 'eps' AND fp = 'FY' AND currency = 'USD/SHARES' AND val IS NOT NULL
)
SELECT symbol, date, close, val AS eps, end_date AS eps_end_date, filed AS eps_filed,
       CASE WHEN val > 0 THEN close / val END AS pe_ratio
FROM daily_closes JOIN company_directory c USING (symbol)
LEFT JOIN earnings e ON e.cik = c.cik AND filed < date
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY end_date DESC, filed DESC, fact_id) = 1
