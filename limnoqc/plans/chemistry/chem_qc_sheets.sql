-- Screened rows on the report's sheets.
-- uses: chem_screened
SELECT CASE WHEN sample_type = 'S' THEN 'Sediment QC Results'
            WHEN qc_type = 'DUP' AND field_lab_id = 'FIELD' THEN 'DUP Phys QC Results'
            ELSE qc_type || ' Chem QC Results' END AS sheet,
       *, NULL::VARCHAR AS notes, NULL::VARCHAR AS dont_use,
       qc_failed_overall IS NOT DISTINCT FROM 'Fail' AS is_fail
FROM chem_screened
WHERE sample_type = 'S'
   OR sample_type IS NOT NULL
      AND (qc_type IN ('SPL', 'RNS', 'FBLK', 'TBLK', 'DDL')
           OR qc_type = 'DUP' AND field_lab_id IS NOT NULL)
