-- QC results by the first thing they lack.
-- uses: qc_link_outcomes
SELECT lab_id, qc_type, outcome, count(*) AS row_count
FROM qc_link_outcomes
GROUP BY ALL
