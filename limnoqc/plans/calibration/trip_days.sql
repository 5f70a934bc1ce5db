-- Sampling days with the parameters and codes collected.
-- uses: probe_readings, trimmed_analytes
SELECT sample_date,
       coalesce(string_agg(DISTINCT parameter, ', ' ORDER BY parameter), '')
           AS collected_parameters,
       string_agg(DISTINCT storet_num, ', ' ORDER BY storet_num) AS storet_collected
FROM probe_readings LEFT JOIN trimmed_analytes USING (storet_num)
GROUP BY sample_date
