WITH taxonomies AS (
    SELECT cik, if(bool_or(taxonomy = 'us-gaap' AND item IS NOT NULL), 'us-gaap', 'ifrs-full')
                AS primary_taxonomy
    FROM filing_facts LEFT JOIN concept_map USING (concept) GROUP BY ALL
)
SELECT symbol, cik_code, primary_taxonomy,
       count(*) FILTER (flow AND fiscal_period = 'Q1') AS q1_lines,
       count(*) FILTER (flow AND fiscal_period = 'Q2') AS q2_lines,
       count(*) FILTER (flow AND fiscal_period = 'Q3') AS q3_lines,
       CASE WHEN count(item) = 0 THEN 'fallback'
            WHEN primary_taxonomy = 'us-gaap' AND least(q1_lines, q2_lines, q3_lines) >= 10 THEN 'filings'
            ELSE 'hybrid' END AS strategy
FROM company_directory LEFT JOIN taxonomies USING (cik) LEFT JOIN filing_lines USING (cik)
LEFT JOIN chart_items USING (item)
GROUP BY symbol, cik_code, primary_taxonomy
