-- The state of every instrument on every sampling day.
-- uses: trip_days, instruments, cal_dates
WITH matched AS (
    SELECT d.sample_date, i.instrument, i.allowed_days,
           list_has_any(string_split(d.storet_collected, ', '), i.codes) AS is_used,
           (SELECT max(cal_date) FROM cal_dates c
            WHERE c.instrument = i.instrument AND c.cal_date <= d.sample_date) AS latest
    FROM trip_days d, instruments i
)
SELECT sample_date, instrument, if(is_used, latest, NULL) AS last_cal_date,
       (sample_date - last_cal_date)::INTEGER AS age_days,
       CASE WHEN NOT is_used THEN 'not_collected'
            WHEN latest IS NULL THEN 'missing'
            WHEN age_days <= allowed_days THEN 'valid'
            ELSE 'expired' END AS status
FROM matched
