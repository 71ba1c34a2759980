SELECT owner AS cik, header, item, original_value, period_date, original_currency
FROM owner_metrics
WHERE kind = 'filer' AND family = 'return'
