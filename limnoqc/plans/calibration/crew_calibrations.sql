-- Each probe reading that has a value, judged by the latest calibration in its crew's workbooks.
-- uses: probe_readings, cal_dates
WITH ages AS (
    SELECT r.loc_id, r.sample_num, r.storet_num, r.value, r.instrument, r.allowed_days,
           count(w.workbook) AS workbooks, (r.sample_date - max(c.cal_date))::INTEGER AS age_days
    FROM (SELECT *, row_number() OVER () AS number FROM probe_readings WHERE value IS NOT NULL) r
    LEFT JOIN sample_crews w ON w.loc_id = r.loc_id AND w.sample_num = r.sample_num
    LEFT JOIN cal_dates c
           ON c.workbook = w.workbook AND c.instrument = r.instrument AND c.cal_date <= r.sample_date
    GROUP BY r.number, r.loc_id, r.sample_num, r.storet_num, r.value, r.instrument, r.sample_date,
             r.allowed_days
)
SELECT loc_id, sample_num, storet_num, value, instrument,
       CASE WHEN workbooks = 0 THEN 'no_crew' WHEN age_days <= allowed_days THEN 'valid'
            WHEN age_days > allowed_days THEN 'expired' ELSE 'missing' END AS status,
       age_days
FROM ages
