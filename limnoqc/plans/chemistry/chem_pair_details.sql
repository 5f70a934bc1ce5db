-- QC and field result pairs, with the load time and units they had in the source tables.
-- uses: dated_qc_results, results_dedup
WITH joined AS (
    SELECT q.loc_id, q.qc_sample, q.lab_id AS qc_lab_id, q.storet_num, a.anl_short AS parameter,
           s.sample_type, coalesce(q.value, q.pquant / 2) AS qc_value,
           q.text_value AS text_qc_value, q.units AS units_qc, q.pquant AS qc_loq, q.qc_type,
           q.lab_snum AS qc_lab_sample_num, f.lab_id AS field_lab_id, s.assoc_samp,
           coalesce(f.value, f.pquant / 2) AS field_value, f.text_value AS text_field_value,
           f.units AS units_field, f.pquant AS field_loq, f.lab_snum AS field_lab_sample_num,
           q.loaded_at, q.units AS source_units_qc, f.units AS source_units_field,
           f.sample_num IS NOT NULL AS has_field_result
    FROM dated_qc_results q
    LEFT JOIN qc_samples s
           ON s.loc_id IS NOT DISTINCT FROM q.loc_id AND s.qc_sample = q.qc_sample
          AND s.qc_type IS NOT DISTINCT FROM q.qc_type
    LEFT JOIN results_dedup f
           ON f.loc_id IS NOT DISTINCT FROM q.loc_id AND f.sample_num = s.assoc_samp
          AND f.storet_num IS NOT DISTINCT FROM q.storet_num
    LEFT JOIN analytes a ON a.storet_num IS NOT DISTINCT FROM q.storet_num
    WHERE year(q.sample_date) BETWEEN 2022 AND 2025
), qc_aligned AS (
    SELECT * REPLACE (
        CASE WHEN units_qc = 'ug/L' AND units_field = 'mg/L' THEN qc_value / 1000
             WHEN units_qc <> 'ug/L' OR units_field <> 'mg/L' THEN qc_value END AS qc_value,
        CASE WHEN units_qc = 'ug/L' AND units_field = 'mg/L' THEN 'mg/L'
             WHEN units_qc <> 'ug/L' OR units_field <> 'mg/L' THEN units_qc END AS units_qc)
    FROM joined
)
SELECT * REPLACE (
    CASE WHEN units_field = 'ug/L' AND units_qc = 'mg/L' THEN field_value / 1000
         WHEN units_field <> 'ug/L' OR units_qc <> 'mg/L' THEN field_value END AS field_value,
    CASE WHEN units_field = 'ug/L' AND units_qc = 'mg/L' THEN 'mg/L'
         WHEN units_field <> 'ug/L' OR units_qc <> 'mg/L' THEN units_field END AS units_field)
FROM qc_aligned
