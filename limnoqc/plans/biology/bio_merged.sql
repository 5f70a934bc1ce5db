-- Each QC count beside the original counts of its taxon.
-- uses: bio_qc_results, bio_field_results
SELECT q.loc_id, s.assoc_samp AS og_sample, q.qc_sample, q.sample_type, c.type_name, q.qc_type,
       o.field_lab_id, q.qc_lab_id, t.sci_name, t.com_name AS common_name, t.itis_tsn, q.taxacode,
       coalesce(o.count_og, 0) AS count_og, coalesce(o.density_og, 0) AS density_og,
       o.density_units_og, coalesce(o.biovolume_og, 0) AS biovolume_og, o.bv_units_og,
       coalesce(q.count_qc, 0) AS count_qc, coalesce(q.density_qc, 0) AS density_qc,
       q.density_units_qc, coalesce(q.biovolume_qc, 0) AS biovolume_qc, q.bv_units_qc,
       coalesce(q.analysis_method, o.analysis_method) AS analysis_method
FROM bio_qc_results q
LEFT JOIN qc_biosamples s
       ON s.loc_id IS NOT DISTINCT FROM q.loc_id AND s.qc_sample = q.qc_sample
      AND s.qc_type IS NOT DISTINCT FROM q.qc_type AND s.sample_type = q.sample_type
LEFT JOIN bio_field_results o
       ON o.loc_id IS NOT DISTINCT FROM q.loc_id AND o.og_sample = s.assoc_samp
      AND o.taxacode IS NOT DISTINCT FROM q.taxacode
LEFT JOIN taxa t ON t.taxacode IS NOT DISTINCT FROM q.taxacode
LEFT JOIN sample_type_codes c ON c.sample_type = q.sample_type
