-- Fail rates by every subset of sheet, lab, parameter and year.
-- uses: chem_qc_sheets
SELECT grouping(sheet, qc_lab_id, parameter, year)::INTEGER AS left_out,
       sheet, qc_lab_id, parameter, year, count(*) AS total,
       count(*) FILTER (is_fail) AS fail_count, fail_count / total AS fail_ratio
FROM (SELECT *, left(qc_sample, 4) AS year FROM chem_qc_sheets WHERE qc_failed_overall IS NOT NULL)
GROUP BY CUBE (sheet, qc_lab_id, parameter, year)
HAVING total > 0
