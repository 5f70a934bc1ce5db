-- Plankton counts of those QC samples.
-- uses: dated_qc_bioresults, bio_qc_samples
SELECT loc_id, qc_sample, lab_id AS qc_lab_id, sample_type, taxacode, count AS count_qc,
       biovolume AS biovolume_qc, density AS density_qc, qc_type,
       density_units AS density_units_qc, bv_units AS bv_units_qc,
       anal_method AS analysis_method, sample_date
FROM dated_qc_bioresults
WHERE sample_type IN ('PQN', 'PQL', 'ZQL', 'ZQN')
  AND qc_sample IN (SELECT qc_sample FROM bio_qc_samples)
