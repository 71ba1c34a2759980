WITH merged AS (
    SELECT i.*, if(bar_id IS NULL, 'inserted', 'updated') AS action
    FROM incoming_bars i LEFT JOIN daily_bars USING (symbol, date)
    UNION ALL
    SELECT * EXCLUDE (bar_id), 'kept' FROM daily_bars ANTI JOIN incoming_bars USING (symbol, date)
)
SELECT symbol, date, open, high, low, close, volume,
       round_even((close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100, 3) AS change, action
FROM merged
WINDOW w AS (PARTITION BY symbol ORDER BY date)
