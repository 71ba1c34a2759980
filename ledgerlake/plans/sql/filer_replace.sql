WITH best AS (
    SELECT * FROM document_facts WHERE accepted AND end_date IS NOT NULL AND filed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, item, end_date
                               ORDER BY form ILIKE '%/A' DESC, filed, unit_place, fact_no) = 1
), reloaded AS (
    SELECT cik, item, fp || '_' || fy AS header, statement_type, sort_order_item, fy, fp, end_date,
           val, original_currency, form, filed
    FROM best JOIN chart_items USING (item) WHERE header IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, item, header ORDER BY filed, end_date DESC) = 1
)
SELECT * EXCLUDE (fact_id), 'stored' AS origin FROM filing_lines ANTI JOIN reloaded USING (cik)
UNION ALL
SELECT *, 'document' FROM reloaded
