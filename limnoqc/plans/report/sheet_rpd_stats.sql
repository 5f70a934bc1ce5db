-- Mean and median RPD of the sediment, duplicate and split sheets.
-- uses: chem_qc_sheets
SELECT sheet, count(rpd) AS rpd_count, avg(rpd) AS mean_rpd, median(rpd) AS median_rpd
FROM chem_qc_sheets
WHERE sample_type = 'S' OR qc_type IN ('DUP', 'SPL')
GROUP BY sheet
