-- Plankton QC samples of the assessment cycle.
-- uses: dated_qc_biosamples
SELECT * EXCLUDE (sample_date)
FROM dated_qc_biosamples
WHERE sample_type IN ('PQN', 'PQL', 'ZQL', 'ZQN') AND year(sample_date) BETWEEN 2022 AND 2025
