WITH month_ends AS (
    SELECT symbol, date_trunc('month', date)::DATE AS formed, close, eps
    FROM point_in_time_valuation
    QUALIFY row_number() OVER (PARTITION BY symbol, formed ORDER BY date DESC) = 1
), held AS (
    SELECT symbol, formed, (formed + INTERVAL 1 MONTH)::DATE AS month_start_date, close,
           1 + 5 * (row_number() OVER (PARTITION BY formed ORDER BY eps / close, symbol) - 1)
               // count(*) OVER (PARTITION BY formed) AS quintile
    FROM month_ends
    WHERE eps IS NOT NULL AND formed < (SELECT max(formed) FROM month_ends)
), gains AS (
    SELECT h.month_start_date, h.quintile, coalesce(e.close / h.close - 1, 0) AS gain,
           earlier.quintile IS DISTINCT FROM h.quintile AS is_entrant,
           avg(gain) OVER (PARTITION BY h.formed) AS market
    FROM held h
    LEFT JOIN month_ends e ON e.symbol = h.symbol AND e.formed = h.month_start_date
    LEFT JOIN held earlier ON earlier.symbol = h.symbol AND earlier.month_start_date = h.formed
)
SELECT month_start_date, quintile, count(*) AS members, count(*) FILTER (is_entrant) AS entrants,
       avg(gain) AS mean_return, mean_return - any_value(market) AS excess_return,
       100 * product(1 + avg(gain)) OVER (PARTITION BY quintile ORDER BY month_start_date)
           AS index_level
FROM gains
GROUP BY month_start_date, quintile
