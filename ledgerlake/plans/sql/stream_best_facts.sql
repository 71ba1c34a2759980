SELECT cik, item, end_date, fact_id, val, currency, fy, fp, form, filed
FROM accepted_facts
WHERE item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik, item, end_date ORDER BY amended DESC, filed, fact_id) = 1
