WITH candidates AS (
    SELECT symbol, item AS raw_name, header, fiscal_year, fiscal_period, period_date, original_value,
           original_currency, filing_type, (1, fact_id, '', 0) AS priority
    FROM source_strategy JOIN filing_lines ON cik = cik_code
    WHERE strategy <> 'fallback'
    UNION ALL
    SELECT symbol, title, header, fiscal_year, fiscal_period,
           last_day(make_date(fiscal_year, CASE fiscal_period WHEN 'Q1' THEN 3 WHEN 'Q2' THEN 6
                                           WHEN 'H1' THEN 6 WHEN 'Q3' THEN 9 ELSE 12 END, 1)),
           original_value, coalesce(currency, 'USD'), 'Scraped-JSON',
           (2, page_id, entry_key, column_no)
    FROM source_strategy JOIN statement_page_decode USING (symbol)
    LEFT JOIN profile_currency USING (symbol)
    WHERE strategy = 'fallback' OR strategy = 'hybrid' AND page_span = 'quarterly'
)
SELECT symbol, item, header, statement_type, sort_order_item, fiscal_year, fiscal_period,
       period_date, original_value, original_currency, filing_type
FROM candidates JOIN item_name_resolution USING (raw_name)
QUALIFY row_number() OVER (PARTITION BY symbol, item, header ORDER BY priority) = 1
