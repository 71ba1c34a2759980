SELECT cik, item, a.header, original_currency, sum(b.original_value) AS ttm_value,
       stddev_samp(b.original_value) AS quarterly_volatility
FROM monetary_quarters a JOIN monetary_quarters b USING (cik, item, original_currency)
WHERE a.quarter_no - b.quarter_no BETWEEN 0 AND 3
GROUP BY ALL
HAVING count(*) = 4
