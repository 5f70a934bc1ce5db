-- Dissimilarity and verdict of each pair of original and QC sample.
-- uses: bio_merged
WITH sums AS (
    SELECT loc_id, og_sample, qc_type, sample_type, sum(density_og) AS sum_a,
           sum(density_qc) AS sum_b, sum(least(density_og, density_qc)) AS sum_c
    FROM bio_merged
    WHERE loc_id IS NOT NULL AND og_sample IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(sum_a + sum_b = 0, 0, 1 - 2 * sum_c / (sum_a + sum_b)) AS bray_curtis_index,
       if(bray_curtis_index <= 0.25, 'Pass', 'Fail') AS bc_result, bc_result = 'Fail' AS is_fail
FROM sums
