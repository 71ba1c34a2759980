SELECT symbol, item, header, period_date, value, page_id
FROM ratio_load JOIN current_pages USING (symbol)
WHERE page_kind = 'ratios'
