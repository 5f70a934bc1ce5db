-- Each verdict's share of its sheet.
-- uses: chem_qc_sheets
SELECT sheet, qc_failed_overall, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY sheet) * 100 AS percentage
FROM chem_qc_sheets
GROUP BY sheet, qc_failed_overall
