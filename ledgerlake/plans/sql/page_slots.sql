-- The slots of every data node; address is the JSON text of a pointer to the slot.
WITH nodes AS (
    SELECT page_id, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS node_no
    FROM (SELECT page_id, json_extract(body, '$.nodes[*]') AS nodes FROM current_pages)
), slots AS (
    SELECT page_id, node_no, unnest(slots) AS slot, generate_subscripts(slots, 1) - 1 AS slot_no
    FROM (SELECT *, json_extract(node, '$.data[*]') AS slots FROM nodes WHERE (node ->> '$.type') = 'data')
)
SELECT *, slot_no::VARCHAR AS address,
       CASE json_type(slot) WHEN 'VARCHAR' THEN slot ->> '$' END AS text,
       CASE json_type(slot) WHEN 'ARRAY' THEN slot -> '$[0]' ELSE slot END AS cell
FROM slots
