WITH stated AS (
    SELECT l.page_id, column_no, l.slot ->> '$.t' AS label
    FROM table_slots r
    JOIN table_slots c ON c.page_id = r.page_id AND c.address = (r.slot -> '$.column')::VARCHAR
    JOIN table_lists l ON l.page_id = c.page_id AND l.address = (c.slot -> '$.columns')::VARCHAR
    WHERE r.slot_no = 0 AND json_type(l.slot, '$.t') = 'VARCHAR'
), cells AS (
    SELECT *, cell ->> '$' AS text FROM table_entries JOIN table_lists USING (page_id, address)
), parts AS (
    SELECT * FROM cells WHERE json_type(cell) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
), labels AS (
    SELECT * FROM stated
    UNION ALL
    SELECT page_id, y.column_no, q.text || ' ' || y.text
    FROM parts y JOIN parts q USING (page_id)
    WHERE y.entry_key = 'fiscalYear' AND q.entry_key = 'fiscalQuarter'
      AND (q.column_no = y.column_no OR q.list_length = 1)
      AND page_id NOT IN (SELECT page_id FROM stated)
), periods AS (
    SELECT page_id, column_no, regexp_extract(label, '([A-Z0-9]+)\s(\d{4})', 1) AS fiscal_period,
           try_cast(regexp_extract(label, '([A-Z0-9]+)\s(\d{4})', 2) AS INT) AS fiscal_year
    FROM labels
)
SELECT page_id, symbol, page_kind, page_span, entry_key, column_no, title,
       fiscal_period || '_' || fiscal_year AS header, fiscal_period, fiscal_year,
       try_cast(text AS DOUBLE) AS original_value
FROM cells JOIN periods USING (page_id, column_no) JOIN current_pages USING (page_id)
WHERE page_kind IN ('income', 'balance', 'cashflow') AND fiscal_year IS NOT NULL
  AND NOT contains(lower(title), 'ttm') AND isfinite(original_value)
  AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
