-- The findings of each sampled station.
-- uses: results_dedup, chem_screened, bray_curtis, uncalibrated_readings
WITH samples AS (
    SELECT DISTINCT loc_id, sample_num,
           EXISTS (SELECT 1 FROM chem_screened c
                   WHERE c.loc_id = f.loc_id AND c.assoc_samp = f.sample_num
                     AND c.qc_type IN ('DDL', 'DUP', 'SPL')) AS is_checked
    FROM results_dedup f
    WHERE loc_id IS NOT NULL
)
SELECT loc_id, count(*) AS sample_count, count(*) FILTER (is_checked) AS checked_samples,
       (SELECT count(qc_failed_overall) FROM chem_screened WHERE loc_id = s.loc_id) AS chem_judged,
       (SELECT count(*) FROM chem_screened WHERE loc_id = s.loc_id AND qc_failed_overall = 'Fail')
           AS chem_failed,
       (SELECT count(*) FROM bray_curtis WHERE loc_id = s.loc_id) AS bio_pairs,
       (SELECT count(*) FROM bray_curtis WHERE loc_id = s.loc_id AND is_fail) AS bio_failed,
       (SELECT count(*) FROM uncalibrated_readings WHERE loc_id = s.loc_id) AS uncalibrated_count
FROM samples s
GROUP BY loc_id
