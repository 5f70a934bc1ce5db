-- Every replicate result beside every field result it is linked to, of any date.
WITH joined AS (
    SELECT q.loc_id, q.qc_sample, q.qc_type, s.assoc_samp, q.storet_num,
           coalesce(q.value, q.pquant / 2) AS q_value, q.units AS q_units,
           coalesce(f.value, f.pquant / 2) AS f_value, f.units AS f_units
    FROM qc_results q
    JOIN (SELECT DISTINCT * EXCLUDE (sample_type) FROM qc_samples) s
         USING (loc_id, qc_sample, qc_type)
    JOIN field_results f
      ON f.loc_id = q.loc_id AND f.sample_num = s.assoc_samp AND f.storet_num = q.storet_num
    WHERE q.qc_type IN ('DDL', 'DUP', 'SPL')
)
SELECT loc_id, qc_sample, qc_type, assoc_samp, storet_num,
       CASE WHEN q_units = 'ug/L' AND f_units = 'mg/L' THEN q_value / 1000
            WHEN q_units <> 'ug/L' OR f_units <> 'mg/L' THEN q_value END AS qc_value,
       CASE WHEN q_units = 'ug/L' AND f_units = 'mg/L' THEN 'mg/L'
            WHEN q_units <> 'ug/L' OR f_units <> 'mg/L' THEN q_units END AS units_qc,
       CASE WHEN f_units = 'ug/L' AND units_qc = 'mg/L' THEN f_value / 1000
            WHEN f_units <> 'ug/L' OR units_qc <> 'mg/L' THEN f_value END AS field_value,
       CASE WHEN f_units = 'ug/L' AND units_qc = 'mg/L' THEN 'mg/L'
            WHEN f_units <> 'ug/L' OR units_qc <> 'mg/L' THEN f_units END AS units_field,
       if(qc_value = 0 AND field_value = 0, 0,
          abs(abs(qc_value) - abs(field_value)) / ((abs(qc_value) + abs(field_value)) / 2) * 100)
           AS rpd
FROM joined
