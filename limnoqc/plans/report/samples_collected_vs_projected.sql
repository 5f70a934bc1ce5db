-- Projected and collected samples per station, year and kind.
-- uses: dated_field_results, dated_qc_samples
WITH taken AS (
    SELECT loc_id, year(sample_date)::INTEGER AS plan_year, sample_kind, count(*) AS samples
    FROM (SELECT DISTINCT loc_id, sample_date, 'NORMAL' AS sample_kind, sample_num
          FROM dated_field_results
          UNION ALL
          SELECT DISTINCT loc_id, sample_date, qc_type, qc_sample FROM dated_qc_samples)
    GROUP BY ALL
), wanted AS (
    SELECT loc_id, plan_year, sample_kind, sum(planned)::BIGINT AS samples
    FROM sampling_plan
    GROUP BY ALL
)
SELECT loc_id, plan_year, sample_kind, coalesce(wanted.samples, 0) AS projected,
       coalesce(taken.samples, 0) AS collected, greatest(projected - collected, 0) AS shortfall
FROM taken FULL JOIN wanted USING (loc_id, plan_year, sample_kind)
WHERE plan_year BETWEEN 2022 AND 2025 AND loc_id IS NOT NULL AND sample_kind IS NOT NULL
