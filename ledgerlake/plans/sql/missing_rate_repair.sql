SELECT cik, item, header, period_date, original_currency, original_value, year_month AS rate_month,
       rate_to_usd, date_diff('month', (year_month || '-01')::DATE, period_date) AS months_stale,
       original_value * rate_to_usd AS repaired_value
FROM usd_conversion
ASOF LEFT JOIN fx_rate_load
    ON original_currency = currency_code AND strftime(period_date, '%Y-%m') > year_month
WHERE rate_missing AND NOT contains(original_currency, '/')
