WITH reports AS (
    SELECT DISTINCT ON (cik, item, currency, start_date, end_date, filed) *
    FROM accepted_facts WHERE item IS NOT NULL AND val IS NOT NULL
    ORDER BY fact_id DESC
), compared AS (
    SELECT *, lag(val) OVER figure AS previous_value, filed - first(filed) OVER figure AS days_after_first
    FROM reports
    WINDOW figure AS (PARTITION BY cik, item, currency, start_date, end_date ORDER BY filed)
)
SELECT fact_id, cik, item, currency, start_date, end_date, filed,
       row_number() OVER (PARTITION BY cik, item, currency, start_date, end_date ORDER BY filed)
           AS revision_no,
       previous_value, val AS new_value, days_after_first, amended
FROM compared
WHERE val <> previous_value
