-- Runs of failing sampling days, grouped by the clean day that ends them.
-- uses: chem_screened
WITH daily AS (
    SELECT loc_id, storet_num, strptime(left(qc_sample, 8), '%Y%m%d')::DATE AS sample_date,
           count(*) FILTER (qc_failed_overall = 'Fail') AS fails
    FROM chem_screened
    WHERE loc_id IS NOT NULL AND storet_num IS NOT NULL AND qc_failed_overall IS NOT NULL
    GROUP BY ALL
), failing AS (
    SELECT *, (SELECT min(c.sample_date) FROM daily c
               WHERE c.loc_id = d.loc_id AND c.storet_num = d.storet_num AND c.fails = 0
                 AND c.sample_date > d.sample_date) AS recovered_on
    FROM daily d
    WHERE fails > 0
)
SELECT loc_id, storet_num, min(sample_date) AS first_date, max(sample_date) AS last_date,
       count(*) AS day_count, sum(fails)::BIGINT AS fail_count, recovered_on
FROM failing
GROUP BY ALL
HAVING day_count >= 2
