-- The latest entry of every field result that has a complete key.
SELECT * EXCLUDE (loaded_at),
       timezone('UTC', min(loaded_at) OVER entries)::DATE AS first_loaded,
       timezone('UTC', loaded_at)::DATE AS last_loaded
FROM field_results
WHERE loc_id IS NOT NULL AND sample_num IS NOT NULL AND storet_num IS NOT NULL
WINDOW entries AS (PARTITION BY loc_id, sample_num, storet_num)
QUALIFY row_number() OVER (
            entries
            ORDER BY loaded_at DESC, lab_snum DESC, text_value DESC, lab_id DESC, units DESC,
                     value DESC, pquant DESC) = 1
