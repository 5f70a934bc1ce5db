-- The three taxa that differ most in each failed pair.
-- uses: bio_merged, bray_curtis
WITH gaps AS (
    SELECT p.loc_id, p.og_sample, p.qc_type, p.sample_type, m.taxacode, sum_a + sum_b AS both_sums,
           sum(abs(m.density_og - m.density_qc)) AS density_gap
    FROM bray_curtis p
    JOIN bio_merged m
      ON m.loc_id = p.loc_id AND m.og_sample = p.og_sample AND m.sample_type = p.sample_type
     AND m.qc_type IS NOT DISTINCT FROM p.qc_type
    WHERE p.is_fail
    GROUP BY ALL
)
SELECT loc_id, og_sample, qc_type, sample_type,
       (row_number() OVER (PARTITION BY loc_id, og_sample, qc_type, sample_type
                           ORDER BY density_gap DESC, taxacode))::INTEGER AS place,
       taxacode, density_gap, density_gap / both_sums AS contribution
FROM gaps
WHERE density_gap > 0
QUALIFY place <= 3
