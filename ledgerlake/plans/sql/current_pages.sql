-- The newest readable page of each symbol and kind, and for statements of each span.
SELECT p.* REPLACE (lower(symbol) AS symbol)
FROM company_pages p JOIN readable_responses ON source_table = 'company_pages' AND id = page_id
QUALIFY row_number() OVER (
    PARTITION BY lower(symbol), page_kind, if(page_kind IN ('ratios', 'profile'), NULL, page_span)
    ORDER BY fetched_at DESC, page_id DESC) = 1
