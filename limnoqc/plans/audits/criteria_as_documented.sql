-- Replicate failures under the established, the written and the converted rule.
-- uses: chem_criteria_details
WITH failed AS (
    SELECT *, least(abs(qc_value), abs(field_value)) AS lower_value,
           abs(abs(qc_value) - abs(field_value)) AS gap,
           if(source_units_qc = 'ug/L' AND units_qc = 'mg/L', qc_loq / 1000, qc_loq) AS scaled_loq
    FROM chem_criteria_details
    WHERE qc_type IN ('DDL', 'DUP', 'SPL') AND qc_failed_criteria1 = 'Fail' AND qc_loq IS NOT NULL
)
SELECT qc_type, parameter, count(*) AS pair_count,
       count(*) FILTER (qc_failed_overall = 'Fail') AS coded_fails,
       count(*) FILTER (lower_value >= 5 * qc_loq OR gap > 2 * qc_loq) AS written_fails,
       count(*) FILTER (lower_value >= 5 * scaled_loq OR gap > 2 * scaled_loq) AS converted_fails
FROM failed
GROUP BY ALL
