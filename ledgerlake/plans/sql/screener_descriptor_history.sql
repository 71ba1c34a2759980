WITH starts AS (
    SELECT * FROM screener_cells WHERE is_descriptor
    WINDOW w AS (PARTITION BY symbol, field_name ORDER BY run_date)
    QUALIFY row_number() OVER w = 1 OR text IS DISTINCT FROM lag(text) OVER w
)
SELECT symbol, field_name, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY symbol, field_name ORDER BY run_date) AS valid_to,
       text AS field_value
FROM starts
