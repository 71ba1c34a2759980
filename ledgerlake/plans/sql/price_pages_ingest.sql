WITH pages AS (
    SELECT DISTINCT page_id, lower(symbol) AS symbol, json_extract(body, '$.results[*]') AS bars
    FROM price_pages JOIN readable_responses ON source_table = 'price_pages' AND id = page_id
), bars AS (
    SELECT page_id, symbol, unnest(bars) AS bar, generate_subscripts(bars, 1) - 1 AS bar_no FROM pages
), parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
               FOR text IN json_extract_string(bar, ['$.o', '$.h', '$.l', '$.c', '$.v'])] AS numbers
    FROM bars WHERE json_type(bar, '$.t') IN ('BIGINT', 'UBIGINT')
)
SELECT page_id, bar_no, symbol, epoch_ms((bar ->> '$.t')::BIGINT)::DATE AS date, numbers[1] AS open,
       numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume
FROM parsed
