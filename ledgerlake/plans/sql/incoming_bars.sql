-- Of the bars on price pages, the one that counts for each symbol and date.
SELECT b.symbol, date, open, high, low, close, volume
FROM price_pages_ingest b JOIN price_pages USING (page_id)
QUALIFY row_number() OVER (PARTITION BY b.symbol, date
                           ORDER BY fetched_at DESC, page_id DESC, bar_no DESC) = 1
