"""DuckDB reference queries that the tests use to verify the output of some corpus jobs."""

EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

WARC_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           strlen(payload) >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to,
       1 AS n_requests
FROM payloads
"""

INFILL_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id,
           coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
           len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), parts AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1:low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM (SELECT lang, unnest([[w1], [w1, w2], [w1, w2, w3]]) AS words FROM places)
    WHERE words[-1] IS NOT NULL
    GROUP BY ALL HAVING f >= 10
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts)
), scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
           (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = head
    JOIN counts y ON y.lang = c.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), standing AS (
    SELECT s.* FROM scored s
    ANTI JOIN (SELECT lang, unnest([head, tail]) AS part, a FROM cuts) longer
        ON longer.lang = s.lang AND longer.part = s.phrase AND 100 * longer.a >= 50 * s.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
