-- Listed stations that have a field result in the assessment cycle.
-- uses: dated_field_results
SELECT loc_id, loc_desc, lat_deg + lat_min / 60 + lat_sec / 3600 AS latitude_dd,
       -(long_deg + long_min / 60 + long_sec / 3600) AS longitude_dd
FROM locations l
WHERE EXISTS (SELECT 1 FROM dated_field_results f
              WHERE f.loc_id IS NOT DISTINCT FROM l.loc_id
                AND year(f.sample_date) BETWEEN 2022 AND 2025)
