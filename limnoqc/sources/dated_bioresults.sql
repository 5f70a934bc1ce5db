-- Biological counts with the date of their sample id, null if it is undated.
SELECT *,
       CASE WHEN regexp_matches(sample_num, '^[0-9]{8}') AND sample_num >= '0001'
            THEN CAST(try_strptime(left(sample_num, 8), '%Y%m%d') AS DATE) END AS sample_date
FROM bioresults
