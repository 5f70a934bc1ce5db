-- Periods of validity of each lab's quantitation limits.
-- uses: dated_field_results, dated_qc_results
WITH daily AS (
    SELECT lab_id, storet_num, units, sample_date, pquant AS loq
    FROM (SELECT * FROM dated_field_results UNION ALL BY NAME SELECT * FROM dated_qc_results)
    WHERE pquant > 0 AND sample_date IS NOT NULL AND lab_id || storet_num || units IS NOT NULL
    GROUP BY lab_id, storet_num, units, sample_date, pquant
    QUALIFY row_number() OVER (PARTITION BY lab_id, storet_num, units, sample_date
                               ORDER BY count(*) DESC, pquant) = 1
), runs AS (
    SELECT *, lead(sample_date) OVER series - 1 AS last_day,
           row_number() OVER series
           - row_number() OVER (PARTITION BY lab_id, storet_num, units, loq ORDER BY sample_date)
               AS run
    FROM daily
    WINDOW series AS (PARTITION BY lab_id, storet_num, units ORDER BY sample_date)
)
SELECT lab_id, storet_num, units, min(sample_date) AS valid_from,
       if(count(last_day) = count(*), max(last_day), NULL) AS valid_to, loq, count(*) AS day_count
FROM runs
GROUP BY lab_id, storet_num, units, loq, run
