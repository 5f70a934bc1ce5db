-- Deduplicated probe readings of the calibrated instruments.
-- uses: results_dedup, instruments
SELECT f.*, strptime(left(sample_num, 8), '%Y%m%d')::DATE AS sample_date, instrument, allowed_days
FROM results_dedup f JOIN instruments ON list_contains(codes, storet_num)
WHERE lab_id = 'FIELD'
