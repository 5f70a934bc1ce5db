-- Field results and late entries per sample month.
-- uses: dated_field_results
SELECT date_trunc('month', sample_date)::DATE AS sample_month, count(*) AS row_count,
       count(*) FILTER (timezone('UTC', loaded_at)::DATE - sample_date > 90) AS late_count
FROM dated_field_results
GROUP BY ALL
