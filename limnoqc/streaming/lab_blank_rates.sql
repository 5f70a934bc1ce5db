-- Blank contamination per lab over four weeks from every Monday.
SELECT lab_id, period_start, count(*) AS blank_count,
       count(*) FILTER (value >= pquant) AS fail_count, fail_count / blank_count AS fail_ratio
FROM (SELECT *, date_trunc('week', timezone('UTC', loaded_at))::DATE - unnest([0, 7, 14, 21])
                    AS period_start
      FROM qc_results
      WHERE qc_type IN ('FBLK', 'RNS') AND pquant IS NOT NULL)
GROUP BY lab_id, period_start
