-- The tally and total nitrogen verdict of each QC sample.
-- uses: chem_screened
SELECT loc_id, qc_sample, count(*) FILTER (qc_failed_overall = 'Pass') AS pass_count,
       count(*) FILTER (qc_failed_overall = 'Fail') AS fail_count,
       count(*) FILTER (qc_failed_overall IS NULL) AS na_count,
       coalesce(min(coalesce(qc_failed_overall, 'Unknown')) FILTER (parameter = 'Nitrogen, Tot'),
                'Absent') AS nitrogen_verdict
FROM chem_screened
GROUP BY ALL
