-- The entries of each page's table, with their titles where they have one.
WITH maps AS (
    SELECT m.page_id, m.slot::MAP(VARCHAR, JSON) AS entries
    FROM table_slots r
    JOIN table_slots m ON m.page_id = r.page_id AND m.address = (r.slot -> '$.financialData')::VARCHAR
    WHERE r.slot_no = 0 AND json_type(m.slot) = 'OBJECT'
), titles AS (
    SELECT s.page_id, k.text AS entry_key, nullif(arg_max(t.text, s.slot_no), '') AS title
    FROM table_slots s
    JOIN table_slots k ON k.page_id = s.page_id AND k.address = (s.slot -> '$.id')::VARCHAR
    JOIN table_slots t ON t.page_id = s.page_id AND t.address = (s.slot -> '$.title')::VARCHAR
    WHERE k.text IS NOT NULL AND t.text IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT page_id, unnest(map_keys(entries)) AS entry_key,
           unnest(map_values(entries))::VARCHAR AS address
    FROM maps
) LEFT JOIN titles USING (page_id, entry_key)
