-- Each QC result beside each field result it checks.
-- uses: chem_pair_details
SELECT * EXCLUDE (loaded_at, source_units_qc, source_units_field, has_field_result)
FROM chem_pair_details
