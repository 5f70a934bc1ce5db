-- Pairs with their final verdicts: total nitrogen follows its two components.
-- uses: chem_criteria
WITH components AS (
    SELECT *,
           count(*) FILTER (parameter = 'Kjeldahl, Tot' AND qc_failed_overall = 'Pass')
               OVER bottle > 0
           AND count(*) FILTER (parameter = 'NO2+NO3, Tot' AND qc_failed_overall = 'Pass')
               OVER bottle > 0 AS both_passed,
           count(*) FILTER (coalesce(parameter, 'Kjeldahl, Tot') = 'Kjeldahl, Tot'
                            AND qc_failed_overall IS DISTINCT FROM 'Fail') OVER bottle = 0
           OR count(*) FILTER (coalesce(parameter, 'NO2+NO3, Tot') = 'NO2+NO3, Tot'
                               AND qc_failed_overall IS DISTINCT FROM 'Fail') OVER bottle = 0
               AS either_failed
    FROM chem_criteria
    WINDOW bottle AS (PARTITION BY loc_id, qc_sample)
)
SELECT * EXCLUDE (both_passed, either_failed) REPLACE (
    CASE WHEN parameter <> 'Nitrogen, Tot' THEN qc_failed_criteria1 END AS qc_failed_criteria1,
    CASE WHEN parameter <> 'Nitrogen, Tot' THEN qc_failed_criteria2 END AS qc_failed_criteria2,
    CASE WHEN parameter IS NULL THEN NULL
         WHEN parameter <> 'Nitrogen, Tot' THEN qc_failed_overall
         WHEN either_failed THEN 'Fail'
         WHEN both_passed THEN 'Pass' END AS qc_failed_overall)
FROM components
