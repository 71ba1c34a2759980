WITH dates AS (
    SELECT page_id, column_no, try_cast(cell ->> '$' AS DATE) AS period_date
    FROM table_entries JOIN table_lists USING (page_id, address)
    WHERE entry_key = 'datekey' AND regexp_full_match(cell ->> '$', '\d{4}-\d\d-\d\d')
), cells AS (
    SELECT page_id, entry_key, title, column_no, cell ->> '$' AS text
    FROM table_entries JOIN table_lists USING (page_id, address)
    UNION ALL
    SELECT page_id, entry_key, title, later.slot_no - head.slot_no, later.cell ->> '$'
    FROM table_entries JOIN table_slots head USING (page_id, address)
    JOIN table_slots later USING (page_id)
    WHERE json_type(head.slot) <> 'ARRAY'
)
SELECT symbol, entry_key, column_no, title, period_date,
       'Q' || quarter(period_date) || '_' || year(period_date) AS header,
       try_cast(text AS DOUBLE) AS value
FROM cells JOIN dates USING (page_id, column_no) JOIN current_pages USING (page_id)
WHERE page_kind = 'ratios' AND period_date IS NOT NULL
  AND lower(title) NOT IN ('ttm', 'last 12 months') AND isfinite(value)
  AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
