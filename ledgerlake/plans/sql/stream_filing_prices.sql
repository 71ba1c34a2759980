SELECT symbol, filed, date, close, volume
FROM filing_events JOIN daily_bars USING (symbol)
WHERE date BETWEEN filed AND filed + 3
