-- Biological QC counts with the date of their sample id, null if it is undated.
SELECT *,
       CASE WHEN regexp_matches(qc_sample, '^[0-9]{8}') AND qc_sample >= '0001'
            THEN CAST(try_strptime(left(qc_sample, 8), '%Y%m%d') AS DATE) END AS sample_date
FROM qc_bioresults
