-- Non-detects and the mean under three substitutions.
-- uses: results_dedup
SELECT storet_num, units, left(sample_num, 4)::INTEGER AS sample_year, count(*) AS result_count,
       count(*) - count(value) AS nondetect_count, avg(coalesce(value, 0)) AS mean_zero,
       avg(coalesce(value, pquant / 2)) AS mean_half, avg(coalesce(value, pquant)) AS mean_full,
       max(pquant) FILTER (value IS NULL) AS max_loq
FROM results_dedup
WHERE coalesce(value, pquant) IS NOT NULL
GROUP BY ALL
