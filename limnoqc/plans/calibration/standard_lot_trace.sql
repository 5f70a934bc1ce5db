-- Each lot of standard with the calibrations made with it and the readings that rest on them.
-- uses: cal_log_load, cal_standards_load, probe_readings
WITH lot_cells AS (
    SELECT workbook, row_no,
           arg_min(cell, cell_no) FILTER (heading = 'Solution') AS solution,
           arg_min(cell, cell_no) FILTER (heading = 'Lot') AS lot,
           arg_min(cell, cell_no) FILTER (heading = 'Strength') AS number,
           arg_min(cell, cell_no) FILTER (heading = 'Expires') AS day
    FROM cal_standards_load WHERE sheet = 'Standards' GROUP BY ALL
), lots AS (
    SELECT * EXCLUDE (number, day),
           CASE WHEN regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(number AS DOUBLE) END AS strength,
           CASE WHEN regexp_matches(day, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day >= '0001'
                THEN try_cast(left(day, 10) AS DATE) END AS expires
    FROM lot_cells
), made_with AS (
    SELECT DISTINCT l.workbook, l.row_no, instrument, c.row_no AS line, cal_date,
           cal_date > expires AS is_expired
    FROM lots l JOIN cal_log_load c ON c.workbook = l.workbook AND strength = CASE
        WHEN instrument = 'Turbidity' THEN 124
        WHEN reading_name IN ('standard_sc', 'orp_standard', 'ph4_standard', 'ph7_standard',
                              'ph10_standard') THEN reading END
    WHERE cal_date IS NOT NULL
), resting AS (
    SELECT r.number, w.workbook, r.instrument, max(c.cal_date) AS cal_date
    FROM (SELECT *, row_number() OVER () AS number FROM probe_readings) r
    JOIN sample_crews w ON w.loc_id = r.loc_id AND w.sample_num = r.sample_num
    JOIN (SELECT DISTINCT workbook, instrument, cal_date FROM cal_log_load) c
      ON c.workbook = w.workbook AND c.instrument = r.instrument AND c.cal_date <= r.sample_date
    GROUP BY ALL
)
SELECT lots.*, count(DISTINCT instrument || line) AS calibration_count,
       count(DISTINCT instrument || line) FILTER (is_expired) AS expired_count,
       count(DISTINCT number) AS reading_count,
       count(DISTINCT number) FILTER (is_expired) AS affected_count
FROM lots LEFT JOIN made_with USING (workbook, row_no)
LEFT JOIN resting USING (workbook, instrument, cal_date)
GROUP BY ALL
