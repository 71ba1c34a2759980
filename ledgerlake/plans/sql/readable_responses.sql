-- The ids of the responses that can be decoded.
SELECT DISTINCT source_table, id FROM response_statuses WHERE status = 'readable'
