-- Screened rows of sediment samples.
-- uses: chem_screened
SELECT * FROM chem_screened WHERE sample_type = 'S'
