-- Original counts that the plankton QC samples refer to.
-- uses: dated_bioresults, bio_qc_samples
SELECT sample_num AS og_sample, loc_id, taxacode, lab_id AS field_lab_id, sample_type,
       count AS count_og, biovolume AS biovolume_og, density AS density_og,
       anal_method AS analysis_method, count_units, density_units AS density_units_og,
       bv_units AS bv_units_og, sample_date
FROM dated_bioresults
WHERE sample_num IN (SELECT assoc_samp FROM bio_qc_samples)
