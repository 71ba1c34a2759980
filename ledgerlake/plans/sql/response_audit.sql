SELECT source_table, status, count(DISTINCT id) AS responses,
       count(*) - count(DISTINCT id) AS repeats, max(body_length) AS longest_body
FROM response_statuses
GROUP BY ALL
