SELECT * EXCLUDE (bar_id),
       CASE WHEN list_count([open, high, low, close, volume]) < 5 THEN 'missing_value'
            WHEN least(open, high, low, close) <= 0 OR volume < 0 THEN 'not_positive'
            WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'outside_range'
       END AS fault
FROM daily_bars
WHERE fault IS NOT NULL
