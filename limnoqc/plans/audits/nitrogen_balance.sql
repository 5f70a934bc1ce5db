-- Total nitrogen against the sum of its components, per sample.
-- uses: results_dedup, trimmed_analytes
WITH amounts AS (
    SELECT loc_id, sample_num, parameter,
           coalesce(value, pquant / 2) / if(units = 'ug/L', 1000, 1) AS amount
    FROM results_dedup
    JOIN (SELECT DISTINCT storet_num, parameter FROM trimmed_analytes) USING (storet_num)
    WHERE loc_id IS NOT NULL AND units IN ('mg/L', 'ug/L')
)
SELECT loc_id, sample_num, avg(amount) FILTER (parameter = 'Kjeldahl, Tot') AS kjeldahl,
       avg(amount) FILTER (parameter = 'NO2+NO3, Tot') AS nitrate,
       avg(amount) FILTER (parameter = 'Nitrogen, Tot') AS total_nitrogen,
       if(kjeldahl + nitrate > 0, 100 * total_nitrogen / (kjeldahl + nitrate), NULL) AS recovery
FROM amounts
GROUP BY loc_id, sample_num
HAVING kjeldahl + nitrate + total_nitrogen IS NOT NULL
