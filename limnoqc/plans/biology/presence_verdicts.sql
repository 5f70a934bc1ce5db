-- Presence-only plankton pairs, judged by their taxon lists.
-- uses: bio_qc_samples
WITH pairs AS (
    SELECT DISTINCT loc_id, assoc_samp AS og_sample, qc_sample, qc_type, sample_type
    FROM bio_qc_samples
    WHERE loc_id IS NOT NULL AND assoc_samp IS NOT NULL AND qc_type IS NOT NULL
      AND sample_type IN ('PQL', 'ZQL')
), lists AS (
    SELECT *,
           ARRAY(SELECT DISTINCT taxacode FROM bioresults o
                 WHERE o.loc_id = p.loc_id AND o.sample_num = p.og_sample
                   AND o.sample_type = p.sample_type
                   AND taxacode IS NOT NULL AND coalesce(count, 1) > 0) AS og,
           ARRAY(SELECT DISTINCT taxacode FROM qc_bioresults q
                 WHERE q.loc_id = p.loc_id AND q.qc_sample = p.qc_sample AND q.qc_type = p.qc_type
                   AND q.sample_type = p.sample_type
                   AND taxacode IS NOT NULL AND coalesce(count, 1) > 0) AS qc
    FROM pairs p
)
SELECT * EXCLUDE (og, qc), len(og) AS og_taxa, len(qc) AS qc_taxa,
       len(list_intersect(og, qc)) AS shared_taxa,
       CASE WHEN og_taxa > 0 AND qc_taxa > 0
            THEN 1 - 2 * shared_taxa / (og_taxa + qc_taxa) END AS dissimilarity,
       CASE WHEN dissimilarity <= 0.25 THEN 'Pass' WHEN dissimilarity > 0.25 THEN 'Fail'
            ELSE 'Unchecked' END AS verdict,
       coalesce(array_to_string(list_sort([t FOR t IN og IF t NOT IN qc]), ', '), '') AS og_only,
       coalesce(array_to_string(list_sort([t FOR t IN qc IF t NOT IN og]), ', '), '') AS qc_only
FROM lists
