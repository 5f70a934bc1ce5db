-- Probe readings that no valid calibration covers.
-- uses: probe_readings, cal_dates
WITH matched AS (
    SELECT loc_id, sample_num, storet_num, value, sample_date, instrument, allowed_days,
           (SELECT max(cal_date) FROM cal_dates c
            WHERE c.instrument = r.instrument AND c.cal_date <= r.sample_date) AS last_cal_date,
           (SELECT min(cal_date) FROM cal_dates c
            WHERE c.instrument = r.instrument AND c.cal_date > r.sample_date) AS following_cal_date
    FROM probe_readings r
)
SELECT * EXCLUDE (allowed_days)
FROM matched
WHERE last_cal_date IS NULL OR sample_date - last_cal_date > allowed_days
