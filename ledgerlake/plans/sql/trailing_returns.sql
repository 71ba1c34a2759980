WITH horizons(horizon, start, years) AS (
    VALUES ('1w', DATE '2025-06-23', NULL), ('1m', DATE '2025-05-30', NULL),
           ('3m', DATE '2025-03-30', NULL), ('6m', DATE '2024-12-30', NULL),
           ('ytd', DATE '2024-12-31', NULL), ('1y', DATE '2024-06-30', 1),
           ('3y', DATE '2022-06-30', 3), ('5y', DATE '2020-06-30', 5)
), bases AS (
    SELECT symbol, horizon, years, max(date) AS base_date, arg_max(close, date) AS base
    FROM daily_closes JOIN horizons ON date <= start GROUP BY ALL
), ends AS (
    SELECT symbol, max(date) AS end_date, arg_max(close, date) AS latest
    FROM daily_closes WHERE date <= DATE '2025-06-30' GROUP BY ALL
)
SELECT symbol, horizon, base_date, end_date, 100 * (latest / base - 1) AS return_pct,
       100 * (pow(latest / base, 1 / years) - 1) AS cagr_pct
FROM bases JOIN ends USING (symbol)
WHERE end_date > base_date
