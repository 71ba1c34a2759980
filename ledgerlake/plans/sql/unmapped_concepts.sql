SELECT taxonomy, concept, count(*) AS facts, count(DISTINCT cik) AS filers, min(filed) AS first_filed,
       max(filed) AS last_filed, rank() OVER (ORDER BY count(DISTINCT cik) DESC) AS priority
FROM accepted_facts
WHERE item IS NULL
GROUP BY taxonomy, concept
