WITH averages AS (
    SELECT symbol, date, close, row_number() OVER w AS closes,
           CASE WHEN closes >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma_20,
           CASE WHEN closes >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma_50,
           CASE WHEN closes >= 150 THEN avg(close) OVER (w ROWS 149 PRECEDING) END AS ma_150,
           CASE WHEN closes >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS ma_200,
           CASE WHEN ma_50 - ma_200 > 1e-9 THEN 'Above' WHEN closes >= 200 THEN 'Below' END AS trend
    FROM daily_closes
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT * EXCLUDE (closes),
       coalesce(trend <> lag(trend) OVER (PARTITION BY symbol ORDER BY date), false) AS crossed
FROM averages
