-- Pairs whose source units differ.
-- uses: chem_pair_details
WITH conflicts AS (
    SELECT storet_num, loc_id, source_units_qc AS units_qc, source_units_field AS units_field
    FROM chem_pair_details
    WHERE has_field_result AND source_units_qc IS DISTINCT FROM source_units_field
)
SELECT storet_num, units_qc, units_field, count(*) AS pair_count,
       count(DISTINCT loc_id) AS location_count,
       CASE WHEN units_qc IN ('ug/L', 'mg/L') AND units_field IN ('ug/L', 'mg/L') THEN 'converted'
            WHEN (units_qc IS NULL OR units_field IS NULL)
             AND coalesce(units_qc, units_field) IN ('ug/L', 'mg/L') THEN 'value_lost'
            ELSE 'unconverted' END AS outcome
FROM conflicts
GROUP BY storet_num, units_qc, units_field
