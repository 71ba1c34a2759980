-- The newest bar of each symbol and day.
SELECT lower(symbol) AS symbol, epoch_ms(t)::DATE AS date, bar_id,
       if(isfinite(o), o, NULL) AS open, if(isfinite(h), h, NULL) AS high,
       if(isfinite(l), l, NULL) AS low, if(isfinite(c), c, NULL) AS close,
       if(isfinite(v), v, NULL) AS volume
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY lower(symbol), date ORDER BY fetched_at DESC, bar_id DESC) = 1
