-- Replicate failures at each of ten RPD limits.
-- uses: chem_criteria
WITH tried AS (
    SELECT parameter, rpd, unnest(range(5, 55, 5))::INTEGER AS rpd_limit,
           abs(qc_value) >= 5 * qc_loq AND abs(field_value) < 5 * qc_loq
               AND abs(abs(qc_value) - abs(field_value)) <= 2 * qc_loq AS is_excused
    FROM chem_criteria
    WHERE qc_type IN ('DDL', 'DUP', 'SPL') AND parameter IS NOT NULL AND rpd IS NOT NULL
)
SELECT parameter, rpd_limit, count(*) AS pair_count,
       count(*) FILTER (rpd > rpd_limit) AS over_limit,
       count(*) FILTER (rpd > rpd_limit AND is_excused IS NOT TRUE) AS fail_count
FROM tried
GROUP BY ALL
