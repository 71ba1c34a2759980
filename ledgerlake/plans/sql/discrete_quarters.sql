SELECT owner AS cik, * EXCLUDE (kind, owner, flow) FROM owner_quarters WHERE kind = 'filer'
