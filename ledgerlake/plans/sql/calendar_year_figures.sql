WITH years AS (
    SELECT l.*, start_date, original_value / (period_date - start_date + 1) AS part
    FROM filing_lines l
    JOIN chart_items USING (item)
    JOIN (SELECT DISTINCT fact_id, start_date FROM filing_facts) USING (fact_id)
    WHERE flow AND fiscal_period = 'FY' AND original_value IS NOT NULL
      AND calc_role IS DISTINCT FROM 'shares' AND start_date <= period_date
), days AS (
    SELECT cik, item, original_currency, day, arg_max(part, period_date) AS part
    FROM (SELECT *, unnest(generate_series(start_date, period_date, INTERVAL 1 DAY)) AS day FROM years)
    GROUP BY ALL
)
SELECT cik, item, original_currency, year(day) AS calendar_year, fsum(part) AS value,
       count(*) AS days_covered, count(*) = dayofyear(make_date(year(min(day)), 12, 31)) AS is_complete
FROM days GROUP BY cik, item, original_currency, calendar_year
