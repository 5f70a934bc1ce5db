-- Pairs with their own verdicts, and the units they had in the source tables.
-- uses: chem_merged_details
WITH measured AS (
    SELECT * REPLACE (
               regexp_replace(parameter, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                   AS parameter),
           CASE WHEN qc_value = 0 AND field_value = 0 THEN 0
                ELSE abs(abs(qc_value) - abs(field_value))
                     / ((abs(qc_value) + abs(field_value)) / 2) * 100 END AS rpd
    FROM chem_merged_details
), first_look AS (
    SELECT *,
           CASE WHEN qc_type IN ('FBLK', 'RNS') AND qc_loq IS NULL THEN NULL
                WHEN qc_type IN ('FBLK', 'RNS') AND qc_value >= qc_loq
                  OR rpd > 20 AND (qc_type IN ('DDL', 'DUP', 'SPL') OR parameter = 'ORP')
                THEN 'Fail' ELSE 'Pass' END AS qc_failed_criteria1
    FROM measured
), second_look AS (
    SELECT *,
           CASE WHEN qc_failed_criteria1 = 'Pass' THEN NULL
                WHEN qc_loq IS NULL THEN 'Can Not Be Calculated due to NA LOQ'
                WHEN qc_type IN ('DDL', 'DUP', 'SPL')
                 AND abs(qc_value) >= 5 * qc_loq AND abs(field_value) < 5 * qc_loq
                 AND abs(abs(qc_value) - abs(field_value)) <= 2 * qc_loq
                THEN 'Pass' ELSE 'Fail' END AS qc_failed_criteria2
    FROM first_look
)
SELECT *,
       if(qc_failed_criteria1 = 'Pass' OR qc_loq IS NULL, qc_failed_criteria1, qc_failed_criteria2)
           AS qc_failed_overall
FROM second_look
