WITH typed AS (
    SELECT run_date, field_name AS column_name,
           CASE WHEN text IS NULL THEN NULL
                WHEN is_numeric THEN 'double'
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
                THEN 'date' ELSE 'string' END AS type
    FROM screener_cells
), runs AS (
    SELECT run_date, column_name, count(*) - count(type) AS null_values,
           count(*) FILTER (type = 'double') AS number_values,
           count(*) FILTER (type = 'date') AS date_values,
           count(*) FILTER (type = 'string') AS text_values,
           if(min(type) <> max(type), 'string', coalesce(min(type), 'empty')) AS run_type,
           if(min(min(type)) OVER so_far <> max(max(type)) OVER so_far, 'string',
              coalesce(min(min(type)) OVER so_far, 'empty')) AS merged_type
    FROM typed GROUP BY run_date, column_name
    WINDOW so_far AS (PARTITION BY column_name ORDER BY run_date)
)
SELECT *, lag(merged_type) OVER (PARTITION BY column_name ORDER BY run_date) AS previous_type,
       CASE WHEN previous_type IS NULL THEN 'new'
            WHEN previous_type = merged_type THEN 'same' ELSE 'widened' END AS change
FROM runs
