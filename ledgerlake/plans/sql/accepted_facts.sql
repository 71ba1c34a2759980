-- Facts of periodic reports, each once; item is null for unmapped concepts.
SELECT DISTINCT f.* REPLACE (CASE WHEN isfinite(val) THEN val END AS val), item,
       upper(form) LIKE '%/A' AS amended, upper(unit_code) AS currency
FROM filing_facts f LEFT JOIN concept_map USING (concept)
WHERE regexp_full_match(upper(form), '(10-K|10-Q|20-F|40-F)(/A)?')
