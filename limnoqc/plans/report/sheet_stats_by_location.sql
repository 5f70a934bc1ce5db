-- Verdict counts per sheet and station.
-- uses: chem_qc_sheets
SELECT sheet, loc_id, count(*) FILTER (qc_failed_overall = 'Pass') AS pass_count,
       count(*) FILTER (qc_failed_overall = 'Fail') AS fail_count,
       count(*) FILTER (qc_failed_overall IS NULL) AS na_count,
       count(qc_failed_overall) AS total, fail_count / nullif(total, 0) AS fail_ratio
FROM chem_qc_sheets
GROUP BY sheet, loc_id
