-- Companies with lower-cased symbols; cik is the padded filer number where that is valid.
WITH padded AS (
    SELECT * REPLACE (lower(symbol) AS symbol),
           regexp_replace(cik_raw, '\.0$', '') AS digits,
           repeat('0', greatest(10 - length(digits), 0)) || digits AS cik_code
    FROM companies
)
SELECT *, CASE WHEN regexp_full_match(cik_code, '[0-9]{10}') THEN cik_code END AS cik FROM padded
