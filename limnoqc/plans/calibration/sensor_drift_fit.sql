-- The line of drift on the days since the previous calibration.
-- uses: cal_log_load
WITH entries AS (
    SELECT workbook, instrument, row_no, cal_date,
           max(reading) FILTER (regexp_full_match(
               reading_name, 'initial_(do_pct|sc)|(ph7|orp|turb_124|pc_rfu|chl_rfu)_initial'))
           - max(reading) FILTER (regexp_full_match(
               reading_name, 'calibrated_(do_pct|sc)|(ph7|orp|turb_124|pc_rfu|chl_rfu)_calibrated'))
               AS drift
    FROM cal_log_load
    WHERE cal_date IS NOT NULL
    GROUP BY ALL
), waited AS (
    SELECT *, cal_date - (SELECT max(p.cal_date) FROM entries p
                          WHERE p.workbook = e.workbook AND p.instrument = e.instrument
                            AND p.cal_date < e.cal_date) AS wait
    FROM entries e
), fitted AS (
    SELECT *, regr_intercept(drift, wait) OVER (PARTITION BY instrument) AS base_drift,
           regr_slope(drift, wait) OVER (PARTITION BY instrument) AS drift_per_day
    FROM waited
    WHERE drift IS NOT NULL AND wait IS NOT NULL
)
SELECT instrument, count(*) AS entry_count, base_drift, drift_per_day,
       sqrt(avg(pow(drift - base_drift - drift_per_day * wait, 2))) AS rmse
FROM fitted
GROUP BY ALL
HAVING count(DISTINCT wait) >= 2
