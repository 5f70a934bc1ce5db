-- Every reading of every non-empty log line.
-- uses: calibration_lines
SELECT workbook, instrument, row_no, reading_name, cells[1] AS analyst, cal_date,
       cells[3] AS cal_time, next_cal_date,
       CASE WHEN regexp_full_match(cells[place], '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(cells[place] AS DOUBLE) END AS reading
FROM (SELECT *, unnest(readings) AS reading_name,
             unnest(range(first_cell, first_cell + len(readings))) AS place
      FROM calibration_lines
      WHERE list_count(cells) > 0)
