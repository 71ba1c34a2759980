-- What each name stands for: a chart item with its place, or a metric with its parent.
WITH wanted AS (
    SELECT title AS name FROM statement_page_decode
    UNION SELECT item FROM concept_map UNION SELECT metric_name FROM metric_tree
), spellings AS (
    SELECT name, regexp_replace(lower(name), '\([^)]*\)', '', 'g') AS bare,
           replace(replace(replace(bare, '&', 'and'), '/', ' '), '-', ' ') AS spaced,
           regexp_replace(spaced, '[^\pL\pN_\pZ\s]', '', 'g') AS kept,
           trim(regexp_replace(kept, '[\pZ\s]+', ' ', 'g')) AS normal
    FROM (
        SELECT name FROM wanted UNION SELECT parent_name FROM metric_tree
        UNION SELECT unnest([alias_name, standard_name]) FROM item_aliases
    )
), loose_aliases AS (
    SELECT normal, arg_max(standard_name, entry_no) AS loose_name
    FROM item_aliases JOIN spellings ON name = alias_name GROUP BY ALL
), items AS (
    SELECT DISTINCT ON (normal) normal, item, statement_type, sort_order_item
    FROM concept_map JOIN spellings ON name = item ORDER BY entry_no
), metrics AS (
    SELECT DISTINCT ON (normal) normal, metric_name, parent_name
    FROM metric_tree JOIN spellings ON name = metric_name ORDER BY entry_no
)
SELECT raw.name, raw.normal, coalesce(item, metric_name, standard.name) AS item, statement_type,
       sort_order_item, CASE WHEN items.item IS NULL THEN parent_name END AS parent_name,
       raw.name IN (SELECT name FROM wanted) AS is_wanted
FROM spellings raw
LEFT JOIN item_aliases ON alias_name = lower(raw.name)
LEFT JOIN loose_aliases ON loose_aliases.normal = raw.normal
JOIN spellings standard ON standard.name = coalesce(standard_name, loose_name, raw.name)
LEFT JOIN items ON items.normal = standard.normal
LEFT JOIN metrics ON metrics.normal = standard.normal
