-- The fail ratio of the last 365 days, per lab, analyte and sampling day.
-- uses: chem_screened
SELECT DISTINCT qc_lab_id, storet_num, sample_date,
       count(*) OVER (PARTITION BY qc_lab_id, storet_num, sample_date) AS day_total,
       count(*) OVER look_back AS total,
       count(*) FILTER (qc_failed_overall = 'Fail') OVER look_back AS fail_count,
       fail_count / total AS fail_ratio
FROM (SELECT *, strptime(left(qc_sample, 8), '%Y%m%d')::DATE AS sample_date FROM chem_screened)
WHERE qc_failed_overall IS NOT NULL
WINDOW look_back AS (PARTITION BY qc_lab_id, storet_num ORDER BY sample_date
                     RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND CURRENT ROW)
