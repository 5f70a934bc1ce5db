-- Screened rows of every other known medium, with their QC group.
-- uses: chem_screened
SELECT *,
       if(qc_type = 'DUP' AND field_lab_id IS NOT NULL,
          if(field_lab_id = 'FIELD', 'Phys_DUP', 'Chem_DUP'), qc_type) AS qc_group
FROM chem_screened
WHERE sample_type <> 'S'
