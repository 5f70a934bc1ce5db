-- The log lines that have a readable date.
-- uses: calibration_lines
SELECT workbook, instrument, row_no, cal_date FROM calibration_lines WHERE cal_date IS NOT NULL
