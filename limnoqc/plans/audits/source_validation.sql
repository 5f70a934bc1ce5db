-- Rows checked and failed per source table and check.
-- uses: dated_field_results, dated_qc_results, dated_bioresults, dated_qc_bioresults
WITH results AS (
    SELECT 'field_results' AS table_name, sample_date, loc_id,
           storet_num IN (SELECT storet_num FROM analytes) AS is_listed,
           coalesce(value, pquant) AS measure
    FROM dated_field_results
    UNION ALL
    SELECT 'qc_results', sample_date, loc_id, storet_num IN (SELECT storet_num FROM analytes),
           coalesce(value, pquant)
    FROM dated_qc_results
    UNION ALL
    SELECT 'bioresults', sample_date, loc_id, taxacode IN (SELECT taxacode FROM taxa),
           coalesce(count, density)
    FROM dated_bioresults
    UNION ALL
    SELECT 'qc_bioresults', sample_date, loc_id, taxacode IN (SELECT taxacode FROM taxa),
           coalesce(count, density)
    FROM dated_qc_bioresults
), lookups AS (
    SELECT 'locations' AS table_name, loc_id AS code FROM locations
    UNION ALL SELECT 'analytes', storet_num FROM analytes
    UNION ALL SELECT 'taxa', taxacode FROM taxa
    UNION ALL SELECT 'sample_type_codes', sample_type FROM sample_type_codes
), outcomes AS (
    SELECT table_name, 'undated' AS check_name, sample_date IS NULL AS failed FROM results
    UNION ALL
    SELECT table_name, 'unknown_location', (loc_id IN (SELECT loc_id FROM locations)) IS NOT TRUE
    FROM results
    UNION ALL SELECT table_name, 'unknown_code', is_listed IS NOT TRUE FROM results
    UNION ALL SELECT table_name, 'no_measure', measure IS NULL FROM results
    UNION ALL SELECT table_name, 'null_key', code IS NULL FROM lookups
    UNION ALL
    SELECT table_name, 'repeated_key', count(code) OVER (PARTITION BY table_name, code) > 1
    FROM lookups
), checks AS (
    SELECT table_name,
           unnest(['undated', 'unknown_location', 'unknown_code', 'no_measure']) AS check_name
    FROM unnest(['field_results', 'qc_results', 'bioresults', 'qc_bioresults']) t(table_name)
    UNION ALL
    SELECT table_name, unnest(['null_key', 'repeated_key'])
    FROM unnest(['locations', 'analytes', 'taxa', 'sample_type_codes']) t(table_name)
)
SELECT table_name, check_name, count(failed) AS rows_checked,
       count(*) FILTER (failed) AS rows_failed
FROM checks LEFT JOIN outcomes USING (table_name, check_name)
GROUP BY ALL
