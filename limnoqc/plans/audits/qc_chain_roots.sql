-- The nearest field sample of each QC sample, by walking every path of links.
WITH RECURSIVE links AS (
    SELECT DISTINCT loc_id, qc_sample, assoc_samp FROM qc_samples
), walks AS (
    SELECT loc_id, qc_sample, assoc_samp AS reached, [assoc_samp] AS visited FROM links
    UNION ALL
    SELECT w.loc_id, w.qc_sample, l.assoc_samp, list_append(w.visited, l.assoc_samp)
    FROM walks w JOIN links l ON l.loc_id = w.loc_id AND l.qc_sample = w.reached
    WHERE NOT list_contains(w.visited, l.assoc_samp)
), nearest AS (
    SELECT loc_id, qc_sample, reached AS root_sample, len(visited)::INTEGER AS link_count
    FROM walks w
    WHERE EXISTS (SELECT 1 FROM field_results WHERE loc_id = w.loc_id AND sample_num = w.reached)
    QUALIFY row_number() OVER (PARTITION BY loc_id, qc_sample ORDER BY len(visited), reached) = 1
)
SELECT DISTINCT loc_id, qc_sample, root_sample, link_count
FROM links LEFT JOIN nearest USING (loc_id, qc_sample)
WHERE loc_id IS NOT NULL AND qc_sample IS NOT NULL
