SELECT owner AS cik, * EXCLUDE (kind, owner, flow)
FROM owner_derived
WHERE kind = 'filer' AND filing_type = 'Derived-FY'
