-- Dissimilarity over the taxa of both samples.
-- uses: bio_qc_samples
WITH pairs AS (
    SELECT DISTINCT loc_id, assoc_samp AS og_sample, qc_sample, qc_type, sample_type
    FROM bio_qc_samples
    WHERE loc_id IS NOT NULL AND assoc_samp IS NOT NULL AND qc_type IS NOT NULL
), sides AS (
    SELECT p.*, o.taxacode, o.density AS a, 0 AS b
    FROM pairs p
    JOIN bioresults o
      ON o.loc_id = p.loc_id AND o.sample_num = p.og_sample AND o.sample_type = p.sample_type
    UNION ALL
    SELECT p.*, q.taxacode, 0, q.density
    FROM pairs p JOIN qc_bioresults q USING (loc_id, qc_sample, qc_type, sample_type)
), per_taxon AS (
    SELECT loc_id, og_sample, qc_sample, qc_type, sample_type, taxacode, sum(a) AS a, sum(b) AS b
    FROM sides
    WHERE taxacode IS NOT NULL AND a + b > 0
    GROUP BY ALL
)
SELECT loc_id, og_sample, qc_sample, qc_type, sample_type,
       sum(a) AS sum_a, sum(b) AS sum_b, sum(least(a, b)) AS sum_c,
       1 - 2 * sum_c / (sum_a + sum_b) AS bray_curtis_index,
       if(bray_curtis_index <= 0.25, 'Pass', 'Fail') AS bc_result,
       count(*) FILTER (b = 0) AS og_only_taxa, count(*) FILTER (a = 0) AS qc_only_taxa
FROM per_taxon
GROUP BY loc_id, og_sample, qc_sample, qc_type, sample_type
