-- Readings after a calibration, held against their standards.
-- uses: cal_log_load, cal_standards_load
WITH leftmost AS (
    SELECT s.workbook, s.row_no, s.heading, s.cell::DOUBLE AS number
    FROM cal_standards_load s
    JOIN cal_log_rows h ON h.workbook = s.workbook AND h.sheet = s.sheet AND h.row_no = 1
    WHERE s.sheet = 'Chlorophyll Standards Table' AND s.cell_no = list_position(h.cells, s.heading)
      AND regexp_full_match(s.cell, '[+-]?[0-9]+(\.[0-9]+)?')
), points AS (
    SELECT v.workbook, v.heading, t.number AS temperature, avg(v.number) AS standard
    FROM leftmost v JOIN leftmost t USING (workbook, row_no)
    WHERE t.heading = 'Temp °C'
    GROUP BY ALL
), needs(reading_name, needed, heading) AS (
    VALUES ('calibrated_sc', 'standard_sc', NULL), ('ph4_calibrated', 'ph4_standard', NULL),
           ('ph7_calibrated', 'ph7_standard', NULL), ('ph10_calibrated', 'ph10_standard', NULL),
           ('orp_calibrated', 'orp_standard', NULL), ('turb_124_calibrated', NULL, NULL),
           ('calibrated_do_pct', 'barom_pressure_mmhg', NULL),
           ('chl_rfu_calibrated', 'chl_temp', 'Chl RFU'),
           ('chl_ugl_calibrated', 'chl_temp', 'Chl ug/L'),
           ('pc_rfu_calibrated', 'pc_rfu_temp', 'PC RFU')
), neighboured AS (
    SELECT r.workbook, r.instrument, r.row_no, r.reading_name, r.cal_date, r.reading, n.heading,
           o.reading AS given,
           max([temperature, standard]) FILTER (temperature <= o.reading) AS low,
           min([temperature, standard]) FILTER (temperature >= o.reading) AS high
    FROM cal_log_load r
    JOIN needs n ON n.reading_name = r.reading_name
    LEFT JOIN cal_log_load o ON o.workbook = r.workbook AND o.instrument = r.instrument
                            AND o.row_no = r.row_no AND o.reading_name = n.needed
    LEFT JOIN points p ON p.workbook = r.workbook AND p.heading = n.heading
    WHERE r.reading IS NOT NULL
    GROUP BY ALL
)
SELECT workbook, instrument, row_no, reading_name, cal_date, reading,
       CASE WHEN reading_name = 'turb_124_calibrated' THEN 124
            WHEN reading_name = 'calibrated_do_pct' THEN given / 7.6
            WHEN heading IS NULL THEN given
            WHEN low = high THEN low[2]
            ELSE low[2] + (high[2] - low[2]) * (given - low[1]) / (high[1] - low[1]) END AS target,
       100 * reading / nullif(target, 0) AS recovery
FROM neighboured
