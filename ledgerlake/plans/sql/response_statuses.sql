-- Every delivered response with its status.
WITH delivered AS (
    SELECT 'filing_docs' AS source_table, fetch_id AS id, body, '$.facts' AS root, 'OBJECT' AS shape
    FROM filing_docs
    UNION ALL SELECT 'company_pages', page_id, body, '$.nodes', 'ARRAY' FROM company_pages
    UNION ALL SELECT 'price_pages', page_id, body, '$.results', 'ARRAY' FROM price_pages
    UNION ALL SELECT 'screener_batches', batch_id, body, '$.data.data', 'OBJECT' FROM screener_batches
)
SELECT source_table, id, coalesce(length(body), 0) AS body_length,
       CASE WHEN coalesce(body, '') = '' THEN 'missing'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(body, root) IS DISTINCT FROM shape THEN 'no_data'
            ELSE 'readable' END AS status
FROM delivered
