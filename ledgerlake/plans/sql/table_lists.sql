-- The elements of every list slot of a table node, with the slots they point to.
WITH elements AS (
    SELECT page_id, address, unnest(pointers)::VARCHAR AS pointer,
           generate_subscripts(pointers, 1) - 1 AS column_no, len(pointers) AS list_length
    FROM (SELECT *, json_extract(slot, '$[*]') AS pointers FROM table_slots)
)
SELECT e.page_id, e.address, column_no, list_length, s.slot, s.cell
FROM elements e LEFT JOIN table_slots s ON s.page_id = e.page_id AND s.address = e.pointer
