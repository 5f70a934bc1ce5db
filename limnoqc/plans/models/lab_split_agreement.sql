-- The typical ratio between two labs and its limits of agreement.
-- uses: chem_merged
SELECT field_lab_id, qc_lab_id, storet_num, count(*) AS pair_count, median(ratio) AS median_ratio,
       exp(avg(ln(ratio))) AS mean_ratio,
       exp(avg(ln(ratio)) - 1.96 * stddev_samp(ln(ratio))) AS lower_ratio,
       exp(avg(ln(ratio)) + 1.96 * stddev_samp(ln(ratio))) AS upper_ratio
FROM (SELECT *, qc_value / field_value AS ratio FROM chem_merged)
WHERE qc_type = 'SPL' AND qc_value > 0 AND field_value > 0 AND units_qc = units_field
  AND field_lab_id IS NOT NULL AND qc_lab_id IS NOT NULL AND storet_num IS NOT NULL
GROUP BY ALL
