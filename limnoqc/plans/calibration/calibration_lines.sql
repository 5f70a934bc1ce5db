-- The lines below the headings of the instrument sheets, with their two dates.
-- uses: instruments
SELECT workbook, row_no, cells, i.*,
       CASE WHEN regexp_matches(cells[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cells[2] >= '0001'
            THEN try_cast(left(cells[2], 10) AS DATE) END AS cal_date,
       CASE WHEN regexp_matches(cells[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cells[4] >= '0001'
             AND first_cell = 5
            THEN try_cast(left(cells[4], 10) AS DATE) END AS next_cal_date
FROM cal_log_rows JOIN instruments i ON i.instrument = sheet
WHERE row_no > 5
