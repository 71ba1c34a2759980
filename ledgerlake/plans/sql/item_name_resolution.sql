WITH RECURSIVE placed AS (
    SELECT name, statement_type, sort_order_item FROM name_matches WHERE statement_type IS NOT NULL
    UNION
    SELECT m.name, p.statement_type, p.sort_order_item
    FROM name_matches m JOIN placed p ON p.name = m.parent_name
)
SELECT name AS raw_name, normal AS normal_name, item,
       coalesce(p.statement_type, 'Unknown') AS statement_type,
       coalesce(p.sort_order_item, 9999) AS sort_order_item
FROM name_matches LEFT JOIN placed p USING (name)
WHERE is_wanted
