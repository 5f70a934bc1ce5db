-- Each distinct contaminated blank result, with its parameter.
-- uses: trimmed_analytes
SELECT loc_id, qc_sample, qc_type, storet_num, value, pquant, min(parameter) AS parameter
FROM qc_results LEFT JOIN trimmed_analytes USING (storet_num)
WHERE qc_type IN ('FBLK', 'RNS') AND value >= pquant
GROUP BY ALL
