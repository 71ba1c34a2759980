-- Each item as its first entry describes it.
SELECT entry_no, item, statement_type, sort_order_item, calc_role,
       statement_type IN ('Income Statement', 'Cash Flow Statement', 'Comprehensive Income') AS flow
FROM concept_map
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY item)
