-- The line of duplicate RPD on nearness to the quantitation limit.
-- uses: chem_criteria
WITH points AS (
    SELECT storet_num, rpd, 2 * qc_loq / (qc_value + field_value) AS x
    FROM chem_criteria
    WHERE qc_type IN ('DUP', 'DDL') AND storet_num IS NOT NULL AND units_qc = units_field
      AND qc_loq > 0 AND qc_value >= qc_loq AND field_value >= qc_loq
), lines AS (
    SELECT storet_num, count(*) AS pair_count, regr_intercept(rpd, x) AS base_rpd,
           regr_slope(rpd, x) AS low_level_rpd
    FROM points
    GROUP BY storet_num
    HAVING pair_count >= 10 AND max(x) - min(x) > 1e-6
)
SELECT lines.*, base_rpd + 0.2 * low_level_rpd AS rpd_at_5_loq,
       sqrt(avg(pow(rpd - base_rpd - low_level_rpd * x, 2))) AS rmse
FROM lines JOIN points USING (storet_num)
GROUP BY ALL
