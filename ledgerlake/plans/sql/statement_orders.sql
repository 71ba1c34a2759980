-- The statements in the order in which they are presented.
SELECT statement_type, position::INT AS statement_sort_order
FROM unnest(['Balance Sheet', 'Income Statement', 'Comprehensive Income', 'Cash Flow Statement',
             'Equity Changes', 'Supplemental Disclosures', 'Supplemental Cash Flow'])
    WITH ORDINALITY AS listed(statement_type, position)
