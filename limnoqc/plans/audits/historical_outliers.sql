-- Results far from the median of their series.
-- uses: results_dedup
WITH centred AS (
    SELECT loc_id, sample_num, storet_num, units, value,
           median(value) OVER (PARTITION BY loc_id, storet_num, units) AS series_median
    FROM results_dedup
    WHERE loc_id IS NOT NULL AND storet_num IS NOT NULL AND units IS NOT NULL AND value IS NOT NULL
)
SELECT *, median(abs(value - series_median)) OVER series AS series_mad,
       0.6745::DOUBLE * (value - series_median) / nullif(series_mad, 0) AS score
FROM centred
WINDOW series AS (PARTITION BY loc_id, storet_num, units)
QUALIFY count(*) OVER series >= 10 AND abs(score) > 3.5
