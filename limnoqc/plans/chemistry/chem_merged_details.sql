-- Pairs without repeats, with the units they had in the source tables.
-- uses: chem_pair_details
SELECT *
FROM chem_pair_details
WINDOW repeats AS (PARTITION BY loc_id, assoc_samp, storet_num, qc_type)
QUALIFY count(DISTINCT [text_qc_value, text_field_value]) OVER repeats > 1
     OR row_number() OVER (
            repeats
            ORDER BY loaded_at, qc_sample, qc_lab_id, parameter, sample_type, qc_value, units_qc,
                     qc_loq, qc_lab_sample_num, field_lab_id, field_value, units_field, field_loq,
                     field_lab_sample_num, source_units_qc) = 1
