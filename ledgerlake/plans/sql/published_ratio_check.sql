SELECT symbol, item, s.header, period_date, original_value AS computed_value, value AS published_value,
       round(original_value::DECIMAL(30, 8) - value::DECIMAL(30, 8), 4)::DOUBLE AS difference,
       abs(difference) > 0.01 AS disagrees
FROM solvency_ratios s JOIN company_directory USING (cik)
JOIN ratio_load USING (symbol, item, period_date)
