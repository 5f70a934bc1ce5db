-- Each QC result with the first thing it lacks.
-- uses: dated_qc_results, dated_field_results
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS result_no FROM dated_qc_results
), followed AS (
    SELECT q.result_no, q.loc_id, q.qc_sample, q.storet_num, q.lab_id, q.qc_type, q.sample_date,
           count(s.qc_sample) AS links, count(s.sample_type) AS types, count(a.anl_short) AS names,
           count(f.sample_num) AS partners
    FROM numbered q
    LEFT JOIN qc_samples s
           ON s.loc_id IS NOT DISTINCT FROM q.loc_id AND s.qc_sample = q.qc_sample
          AND s.qc_type IS NOT DISTINCT FROM q.qc_type
    LEFT JOIN analytes a ON a.storet_num IS NOT DISTINCT FROM q.storet_num
    LEFT JOIN (SELECT * FROM dated_field_results WHERE year(sample_date) BETWEEN 2022 AND 2025) f
           ON f.loc_id IS NOT DISTINCT FROM q.loc_id AND f.sample_num = s.assoc_samp
          AND f.storet_num IS NOT DISTINCT FROM q.storet_num
    GROUP BY ALL
)
SELECT loc_id, qc_sample, storet_num, lab_id, qc_type,
       CASE WHEN sample_date IS NULL THEN 'undated'
            WHEN year(sample_date) NOT BETWEEN 2022 AND 2025 THEN 'out_of_range'
            WHEN links = 0 THEN 'no_qc_sample'
            WHEN types = 0 THEN 'no_sample_type'
            WHEN names = 0 THEN 'no_parameter'
            WHEN partners = 0 AND qc_type IN ('DDL', 'DUP', 'SPL') THEN 'no_field_result'
            ELSE 'linked' END AS outcome
FROM followed
