-- Field results with the outcome of their replicates.
-- uses: results_dedup, chem_screened
WITH checks AS (
    SELECT loc_id, assoc_samp, storet_num, count(*) AS replicates, max(rpd) AS max_rpd,
           min(qc_failed_overall) AS verdict
    FROM chem_screened
    WHERE qc_type IN ('DDL', 'DUP', 'SPL')
    GROUP BY ALL
)
SELECT f.*, coalesce(c.replicates, 0) AS replicate_count, c.max_rpd,
       coalesce(c.verdict, 'Unchecked') AS qc_verdict
FROM results_dedup f
LEFT JOIN checks c
       ON c.loc_id IS NOT DISTINCT FROM f.loc_id AND c.assoc_samp = f.sample_num
      AND c.storet_num IS NOT DISTINCT FROM f.storet_num
