-- uses: lowered_words
-- The table `held_out_ids` lists the documents that are not learned from. A space ends each text.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(words || [' ']) AS token
    FROM lowered_words
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT sum(uses)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.1) / (SELECT sum(uses + 0.1) + 0.1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
