-- Uncovered days between successive calibrations.
-- uses: cal_dates, instruments
SELECT workbook, instrument, cal_date + allowed_days + 1 AS lapse_start,
       lead(cal_date) OVER (PARTITION BY workbook, instrument ORDER BY cal_date) - 1 AS lapse_end,
       (lapse_end - lapse_start + 1)::INTEGER AS lapse_days
FROM cal_dates JOIN instruments USING (instrument)
WHERE instrument <> 'DO'
QUALIFY lapse_days >= 1
