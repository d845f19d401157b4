WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT node, doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])
           END AS shingles
    FROM worded
), members AS (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.node, other.node AS neighbour
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.node, other.node, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable(node, doc_id) AS (
    SELECT node, doc_id FROM sets
    UNION
    SELECT links.neighbour, reachable.doc_id FROM reachable JOIN links USING (node)
), components AS (
    SELECT node, min(doc_id) AS component_id FROM reachable GROUP BY node
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN components USING (node)
