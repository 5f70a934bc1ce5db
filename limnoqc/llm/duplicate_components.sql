-- uses: lowered_words
WITH RECURSIVE windows AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:])) AS shingle
    FROM lowered_words
), sets AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(n_words - 2, 1))
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY doc_id
