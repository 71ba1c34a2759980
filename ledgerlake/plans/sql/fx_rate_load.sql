WITH observed AS (
    SELECT currency_code, frequency, obs_date, date_trunc('month', obs_date)::DATE AS month,
           CASE WHEN regexp_full_match(obs_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trim(obs_value) END AS number
    FROM fx_observations
    WHERE obs_date >= DATE '2008-01-01' AND currency_code <> 'USD' AND frequency IN ('d', 'm', 'q')
    QUALIFY row_number() OVER (PARTITION BY currency_code, frequency, obs_date ORDER BY obs_id DESC) = 1
), usable AS (
    SELECT currency_code, frequency FROM observed GROUP BY ALL
    HAVING min(obs_date) = min(obs_date) FILTER (number IS NOT NULL)
), used AS (
    SELECT *, currency_code IN (SELECT currency_code FROM fx_observations WHERE is_inverted) AS inverted
    FROM observed
    JOIN (SELECT currency_code, min(frequency) AS frequency FROM usable GROUP BY ALL)
        USING (currency_code, frequency)
    WHERE number IS NOT NULL
), sums AS (
    SELECT currency_code, month, inverted, count(*)::HUGEINT * 10000000000 AS days,
           sum((number::DECIMAL(22, 10) * 10000000000)::HUGEINT) AS total
    FROM used WHERE frequency = 'd' GROUP BY ALL HAVING total <> 0
), means AS (
    SELECT *, if(inverted, days, abs(total)) * 10000 AS n, if(inverted, abs(total), days) AS d
    FROM sums
)
SELECT currency_code, strftime(month, '%Y-%m') AS year_month,
       sign(total) * (n // d + (2 * (n % d) > d OR 2 * (n % d) = d AND n // d % 2 = 1)::INT) / 10000
           AS rate_to_usd,
       'd' AS frequency
FROM means
UNION ALL
SELECT currency_code, strftime(month + to_months(later::INT), '%Y-%m'),
       arg_max(if(inverted, 1 / number::DOUBLE, number::DOUBLE), obs_date), frequency
FROM (SELECT *, unnest(if(frequency = 'q', [0, 1, 2], [0])) AS later FROM used)
WHERE number::DOUBLE <> 0 AND (frequency = 'm' OR frequency = 'q' AND month(month) IN (1, 4, 7, 10))
GROUP BY ALL
