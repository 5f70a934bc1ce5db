-- The most similar original of each QC sample, by comparing it with all of its station and day.
-- uses: dated_bioresults, dated_qc_bioresults
WITH densities AS (
    SELECT side, loc_id, sample_type, sample_date, id, taxacode, sum(density) AS density
    FROM (SELECT 'qc' AS side, qc_sample AS id, * FROM dated_qc_bioresults
          UNION ALL BY NAME
          SELECT 'og' AS side, sample_num AS id, * FROM dated_bioresults)
    WHERE sample_type IN ('PQN', 'ZQN') AND taxacode IS NOT NULL AND density > 0
    GROUP BY ALL
), totals AS (
    SELECT side, loc_id, sample_type, sample_date, id, sum(density) AS total
    FROM densities
    GROUP BY ALL
), shared AS (
    SELECT loc_id, sample_type, q.id AS qc_sample, o.id AS sample_num,
           sum(least(q.density, o.density)) AS density
    FROM densities q JOIN densities o USING (loc_id, sample_type, sample_date, taxacode)
    WHERE q.side = 'qc' AND o.side = 'og'
    GROUP BY ALL
), candidates AS (
    SELECT loc_id, sample_type, q.id AS qc_sample, o.id AS sample_num, q.total + o.total AS total
    FROM totals q JOIN totals o USING (loc_id, sample_type, sample_date)
    WHERE q.side = 'qc' AND o.side = 'og'
), best AS (
    SELECT loc_id, qc_sample, sample_type, count(*) OVER rivals AS candidate_count,
           sample_num AS best_sample, 1 - 2 * coalesce(density, 0) / total AS best_index
    FROM candidates LEFT JOIN shared USING (loc_id, sample_type, qc_sample, sample_num)
    WINDOW rivals AS (PARTITION BY loc_id, qc_sample, sample_type)
    QUALIFY row_number() OVER (rivals ORDER BY best_index, sample_num) = 1
)
SELECT *, EXISTS (SELECT 1 FROM qc_biosamples s
                  WHERE s.loc_id = best.loc_id AND s.qc_sample = best.qc_sample
                    AND s.sample_type = best.sample_type
                    AND s.assoc_samp = best.best_sample) AS is_linked
FROM best
