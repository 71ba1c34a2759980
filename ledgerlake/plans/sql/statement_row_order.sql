SELECT cik, item, header, statement_type, coalesce(o.statement_sort_order, 99) AS statement_sort_order,
       sort_order_item, row_number() OVER (PARTITION BY cik ORDER BY place) - 1 AS sort_key,
       row_number() OVER (PARTITION BY cik, item ORDER BY place) AS extracted_order
FROM (
    SELECT *, (coalesce(statement_sort_order, 99), sort_order_item, fiscal_year,
               coalesce(list_position(['Q1', 'H1', 'Q2', 'Q3', 'H2', 'Q4', 'FY'], fiscal_period), 99),
               item, header) AS place
    FROM filing_lines LEFT JOIN statement_orders USING (statement_type)
) o
