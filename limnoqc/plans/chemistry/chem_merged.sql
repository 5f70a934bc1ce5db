-- Pairs without repeats.
-- uses: chem_merged_details
SELECT * EXCLUDE (loaded_at, source_units_qc, source_units_field, has_field_result)
FROM chem_merged_details
