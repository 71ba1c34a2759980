-- The typed facts of each filer's newest document, with their order of appearance.
-- Where a document lists a unit of a concept twice, the second list continues the first.
WITH newest AS (
    SELECT cik, body
    FROM filing_docs JOIN readable_responses ON source_table = 'filing_docs' AND id = fetch_id
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, fetch_id DESC) = 1
), taxonomies AS MATERIALIZED (
    SELECT cik, key AS taxonomy, value AS concepts, id AS taxonomy_no
    FROM newest, json_each(body, '$.facts') WHERE type = 'OBJECT'
), concepts AS MATERIALIZED (
    SELECT cik, taxonomy, key AS concept, value -> '$.units' AS units, taxonomy_no, id AS concept_no
    FROM taxonomies, json_each(concepts) WHERE json_type(value, '$.units') = 'OBJECT'
), units AS MATERIALIZED (
    SELECT cik, taxonomy, concept, key AS unit_code, json_extract(value, '$[*]') AS facts,
           [taxonomy_no, concept_no, id] AS unit_place,
           sum(len(facts)) OVER (PARTITION BY cik, taxonomy, concept, key ORDER BY unit_place)
               - len(facts) AS earlier
    FROM concepts, json_each(units)
), facts AS (
    SELECT * EXCLUDE (facts), unnest(facts) AS fact,
           earlier::INT + generate_subscripts(facts, 1) - 1 AS fact_no
    FROM units
)
SELECT cik, taxonomy, concept, unit_code, fact_no, item, upper(unit_code) AS original_currency,
       try_cast(regexp_extract(fact ->> '$.start', '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
       try_cast(regexp_extract(fact ->> '$.end', '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date,
       CASE WHEN json_type(fact, '$.val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (fact ->> '$.val')::DOUBLE END AS val,
       CASE json_type(fact, '$.accn') WHEN 'VARCHAR' THEN fact ->> '$.accn' END AS accn,
       CASE WHEN json_type(fact, '$.fy') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(fact ->> '$.fy' AS INT) END AS fy,
       CASE json_type(fact, '$.fp') WHEN 'VARCHAR' THEN fact ->> '$.fp' END AS fp,
       fact ->> '$.form' AS form,
       try_cast(regexp_extract(fact ->> '$.filed', '^\d{4}-\d\d-\d\d$') AS DATE) AS filed,
       unit_place, regexp_full_match(upper(form), '(10-K|10-Q|20-F|40-F)(/A)?') AS accepted
FROM facts JOIN concept_map USING (concept)
