WITH listings AS (
    SELECT symbol, page_id, node_no, (slot -> '$.currency')::VARCHAR AS address
    FROM page_slots JOIN current_pages USING (page_id)
    WHERE page_kind = 'profile' AND json_exists(slot, '$.currency') AND json_exists(slot, '$.symbol')
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY node_no, slot_no) = 1
), stated AS (
    SELECT symbol, text FROM listings JOIN page_slots USING (page_id, node_no, address) WHERE text <> ''
)
SELECT symbol, coalesce(upper(text), 'USD') AS currency, text IS NULL AS is_default
FROM (SELECT DISTINCT lower(symbol) AS symbol FROM company_pages WHERE page_kind = 'profile')
LEFT JOIN stated USING (symbol)
