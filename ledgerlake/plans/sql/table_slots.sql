-- The slots of each page's table node.
SELECT *
FROM page_slots
JOIN (
    SELECT page_id, min(node_no) AS node_no
    FROM page_slots WHERE slot_no = 0 AND json_exists(slot, '$.financialData') GROUP BY ALL
) USING (page_id, node_no)
