-- The lines that metrics are calculated from.
SELECT * FROM owner_quarters WHERE kind = 'filer'
UNION ALL BY NAME
SELECT *
FROM (SELECT * EXCLUDE (half_yearly) FROM owner_aligned UNION ALL BY NAME SELECT * FROM owner_derived)
WHERE kind = 'company' AND item NOT IN (SELECT metric_name FROM metric_tree)
