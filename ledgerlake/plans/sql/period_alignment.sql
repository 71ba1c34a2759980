SELECT owner AS cik, * EXCLUDE (kind, owner, flow) FROM owner_aligned WHERE kind = 'filer'
