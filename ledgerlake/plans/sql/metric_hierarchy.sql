WITH RECURSIVE walks AS (
    SELECT metric_name, metric_order, [metric_name] AS path, parent_name AS ahead FROM metric_tree
    UNION ALL
    SELECT metric_name, metric_order, list_append(path, item), parent_name
    FROM walks JOIN name_matches ON name = ahead
    WHERE parent_name IS NOT NULL AND NOT list_contains(path, item)
)
SELECT metric_name, metric_order,
       CASE WHEN m.statement_type IS NOT NULL THEN 'placed'
            WHEN parent_name IS NULL THEN 'orphan' ELSE 'cycle' END AS status,
       len(path) AS depth, path, if(status = 'placed', item, NULL) AS root_item,
       coalesce(m.statement_type, 'Unknown') AS statement_type,
       coalesce(m.sort_order_item, 9999) AS sort_order_item
FROM walks JOIN name_matches m ON name = ahead
QUALIFY depth = max(depth) OVER (PARTITION BY metric_name)
