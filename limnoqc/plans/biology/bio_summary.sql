-- Verdict shares, with the mean and median index of all pairs.
-- uses: bray_curtis
SELECT bc_result, count(*) AS pair_count,
       count(*) / (SELECT count(*) FROM bray_curtis) * 100 AS percentage,
       (SELECT avg(bray_curtis_index) FROM bray_curtis) AS mean_index,
       (SELECT median(bray_curtis_index) FROM bray_curtis) AS median_index
FROM bray_curtis
GROUP BY bc_result
