SELECT date_trunc('week', filed)::DATE AS week_start,
       CASE WHEN upper(form) IN ('10-K', '10-Q', '20-F', '40-F') THEN 'original'
            WHEN upper(form) IN ('10-K/A', '10-Q/A', '20-F/A', '40-F/A') THEN 'amended'
            ELSE 'other' END AS form_group,
       count(DISTINCT fact_id) AS facts,
       count(DISTINCT fact_id) FILTER (item IS NOT NULL) AS mapped_facts,
       count(DISTINCT accn) AS filings, count(DISTINCT cik) AS filers
FROM filing_facts LEFT JOIN concept_map USING (concept)
GROUP BY ALL
