WITH around AS (
    SELECT symbol, filed, filings,
           arg_max(close, date) FILTER (date < filed) AS close_before,
           arg_min(close, date) FILTER (date - filed BETWEEN 1 AND 7) AS close_after,
           arg_max(close, date) AS close_later
    FROM filing_events JOIN daily_closes USING (symbol)
    WHERE date BETWEEN filed - 7 AND filed + 30
    GROUP BY ALL
)
SELECT * EXCLUDE (close_later), 100 * (close_after / close_before - 1) AS reaction_pct,
       100 * (close_later / close_after - 1) AS drift_pct
FROM around
WHERE reaction_pct IS NOT NULL
