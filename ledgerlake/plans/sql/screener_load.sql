SELECT symbol, field_name AS column_name,
       dense_rank() OVER (ORDER BY field_rank NULLS LAST, field_name) AS column_no,
       if(bool_and(is_numeric) OVER (PARTITION BY field_name), 'double', 'string') AS column_type,
       number AS number_value, CASE WHEN number IS NULL THEN text END AS text_value
FROM screener_cells
WHERE is_current
QUALIFY text IS NOT NULL
