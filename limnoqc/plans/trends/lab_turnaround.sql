-- Quantiles of the days from sampling to entry.
-- uses: dated_field_results, dated_qc_results
WITH delays AS (
    SELECT lab_id, year(sample_date)::INTEGER AS sample_year,
           list_sort(list((timezone('UTC', loaded_at)::DATE - sample_date)::INTEGER)) AS days
    FROM (SELECT * FROM dated_field_results UNION ALL BY NAME SELECT * FROM dated_qc_results)
    WHERE sample_year BETWEEN 2022 AND 2025
    GROUP BY ALL
)
SELECT lab_id, sample_year, len(days) AS result_count,
       days[(50 * len(days) + 99) // 100] AS days_to_50_percent,
       days[(90 * len(days) + 99) // 100] AS days_to_90_percent,
       days[(99 * len(days) + 99) // 100] AS days_to_99_percent, days[-1] AS days_to_last
FROM delays
