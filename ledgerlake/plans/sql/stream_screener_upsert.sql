SELECT symbol, field_name AS screener_metric, number AS metric_value, run_date
FROM screener_cells
WHERE is_current AND NOT is_descriptor AND number IS NOT NULL
