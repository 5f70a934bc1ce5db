-- The filled cells of the standards sheets, with their headings.
WITH body AS (
    SELECT workbook, sheet, row_no, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell
    FROM cal_log_rows
    WHERE sheet IN ('Standards', 'Chlorophyll Standards Table') AND row_no > 1
)
SELECT b.workbook, b.sheet, b.row_no, b.cell_no::INTEGER AS cell_no, h.cells[b.cell_no] AS heading,
       b.cell
FROM body b
LEFT JOIN cal_log_rows h ON h.workbook = b.workbook AND h.sheet = b.sheet AND h.row_no = 1
WHERE b.cell IS NOT NULL
