-- The instrument-days without a valid calibration.
-- uses: uncalibrated_readings
SELECT sample_date, instrument, if(last_cal_date IS NULL, 'missing', 'expired') AS status,
       last_cal_date, count(*) AS reading_count, count(DISTINCT loc_id) AS location_count
FROM uncalibrated_readings
GROUP BY ALL
