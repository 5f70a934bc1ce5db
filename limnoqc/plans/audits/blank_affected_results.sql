-- Results that share station, day and analyte with a contaminated blank.
-- uses: results_dedup
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS result_no FROM results_dedup
)
SELECT f.loc_id, f.sample_num, f.storet_num, f.lab_id, f.value, f.units,
       count(DISTINCT b.qc_sample) AS blank_count,
       max(CASE WHEN b.units = f.units THEN b.value
                WHEN b.units = 'mg/L' AND f.units = 'ug/L' THEN b.value * 1000
                WHEN b.units = 'ug/L' AND f.units = 'mg/L' THEN b.value / 1000 END) AS blank_value
FROM numbered f
JOIN qc_results b
  ON b.loc_id = f.loc_id AND b.storet_num = f.storet_num
 AND left(b.qc_sample, 8) = left(f.sample_num, 8)
WHERE b.qc_type IN ('FBLK', 'RNS') AND b.value >= b.pquant
GROUP BY f.result_no, f.loc_id, f.sample_num, f.storet_num, f.lab_id, f.value, f.units
