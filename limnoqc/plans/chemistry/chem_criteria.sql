-- Pairs with their own verdicts.
-- uses: chem_criteria_details
SELECT * EXCLUDE (loaded_at, source_units_qc, source_units_field, has_field_result)
FROM chem_criteria_details
