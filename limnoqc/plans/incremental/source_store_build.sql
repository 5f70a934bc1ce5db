-- The keys of the six sample and result tables, counted at three levels.
WITH full_keys(table_name, full_key) AS (
    SELECT 'qc_results', [loc_id, qc_sample, qc_type] FROM qc_results
    UNION ALL SELECT 'qc_samples', [loc_id, qc_sample, qc_type] FROM qc_samples
    UNION ALL SELECT 'field_results', [loc_id, sample_num, storet_num] FROM field_results
    UNION ALL SELECT 'qc_biosamples', [loc_id, qc_sample, qc_type, sample_type] FROM qc_biosamples
    UNION ALL SELECT 'qc_bioresults', [loc_id, qc_sample, qc_type, sample_type] FROM qc_bioresults
    UNION ALL SELECT 'bioresults', [loc_id, sample_num, taxacode] FROM bioresults
), levels AS (
    SELECT table_name, unnest(['station', 'sample', 'match']) AS key_level,
           unnest([1, 2, 4]) AS width
    FROM unnest(['qc_results', 'qc_samples', 'field_results', 'qc_biosamples', 'qc_bioresults',
                 'bioresults']) AS names(table_name)
), sizes AS (
    SELECT table_name, key_level, full_key[:width] AS parts, count(*) AS size,
           sum(count(*)) OVER (PARTITION BY table_name, key_level) AS total
    FROM full_keys JOIN levels USING (table_name)
    GROUP BY table_name, key_level, parts
)
SELECT table_name, key_level, coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(sum(size) FILTER (list_count(parts) < len(parts)), 0)::BIGINT AS null_key_rows,
       count(size) AS key_count, count(*) FILTER (size > 1) AS repeated_keys,
       count(*) FILTER (100 * size > total) AS heavy_keys, coalesce(max(size), 0) AS max_key_rows
FROM levels LEFT JOIN sizes USING (table_name, key_level)
GROUP BY ALL
