WITH leading_bars AS (
    SELECT lower(symbol) AS symbol, epoch_ms(t)::DATE AS date, bar_id,
           [if(isfinite(price), price, NULL) FOR price IN [o, h, l, c, v]] AS prices
    FROM (SELECT DISTINCT ON (bar_id) * FROM price_bars)
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY lower(symbol), date ORDER BY bar_id)
), changes AS (
    SELECT *, lag(prices) OVER (PARTITION BY symbol, date ORDER BY bar_id) AS old
    FROM leading_bars QUALIFY prices IS DISTINCT FROM old
)
SELECT symbol, date, row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id) AS version,
       bar_id, if(old IS NULL, 'inserted', 'updated') AS action, prices[1] AS open,
       prices[2] AS high, prices[3] AS low, prices[4] AS close, prices[5] AS volume,
       old[4] AS old_close
FROM changes
