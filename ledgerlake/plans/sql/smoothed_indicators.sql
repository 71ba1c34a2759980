WITH RECURSIVE kept AS (
    SELECT *, row_number() OVER w AS bar_no, lag(close) OVER w AS p
    FROM daily_bars WHERE high > 0 AND low > 0 AND close > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), moves AS MATERIALIZED (
    SELECT symbol, date, bar_no, greatest(close - p, 0) AS gain, greatest(p - close, 0) AS loss,
           greatest(high - low, abs(high - p), abs(low - p)) AS true_range
    FROM kept WHERE bar_no > 1
), smoothed AS (
    SELECT symbol, max(date) AS date, max(bar_no) AS bar_no, avg(gain) AS gain, avg(loss) AS loss,
           avg(true_range) AS true_range
    FROM moves WHERE bar_no <= 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.date, m.bar_no, (13 * s.gain + m.gain) / 14, (13 * s.loss + m.loss) / 14,
           (13 * s.true_range + m.true_range) / 14
    FROM smoothed s JOIN moves m ON m.symbol = s.symbol AND m.bar_no = s.bar_no + 1
)
SELECT symbol, date, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi_14,
       true_range AS atr_14
FROM smoothed
