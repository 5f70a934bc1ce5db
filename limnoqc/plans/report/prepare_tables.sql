-- The size of each prepared table.
-- uses: dated_qc_results, results_dedup, chem_merged, bio_qc_samples, bio_merged
-- uses: locations_sampled
SELECT 'qc_results' AS dataset, count(*) AS row_count, count(DISTINCT loc_id) AS location_count
FROM dated_qc_results
WHERE year(sample_date) BETWEEN 2022 AND 2025
UNION ALL SELECT 'qc_samples', count(*), count(DISTINCT loc_id) FROM qc_samples
UNION ALL SELECT 'results_dedup', count(*), count(DISTINCT loc_id) FROM results_dedup
UNION ALL SELECT 'analytes', count(*), NULL FROM analytes
UNION ALL SELECT 'chem_merged', count(*), count(DISTINCT loc_id) FROM chem_merged
UNION ALL SELECT 'qc_biosamples', count(*), count(DISTINCT loc_id) FROM bio_qc_samples
UNION ALL SELECT 'bio_qc_results', count(*), count(DISTINCT loc_id) FROM bio_qc_results
UNION ALL SELECT 'bio_field_results', count(*), count(DISTINCT loc_id) FROM bio_field_results
UNION ALL SELECT 'taxa', count(*), NULL FROM taxa
UNION ALL SELECT 'sample_type_codes', count(*), NULL FROM sample_type_codes
UNION ALL SELECT 'bio_merged', count(*), count(DISTINCT loc_id) FROM bio_merged
UNION ALL SELECT 'locations_sampled', count(*), count(DISTINCT loc_id) FROM locations_sampled
