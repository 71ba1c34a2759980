SELECT cik, item, fp || '_' || fy AS header, statement_type, sort_order_item, fy AS fiscal_year,
       fp AS fiscal_period, end_date AS period_date, val AS original_value,
       currency AS original_currency, form AS filing_type, filed AS filed_date, fact_id
FROM stream_best_facts JOIN chart_items USING (item)
WHERE fy IS NOT NULL AND fp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik, item, header ORDER BY filed, end_date DESC) = 1
