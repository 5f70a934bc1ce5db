-- Every QC result, with its date and whether it has one.
-- uses: dated_qc_results
SELECT * EXCLUDE (loaded_at), sample_date IS NOT NULL AS accepted FROM dated_qc_results
