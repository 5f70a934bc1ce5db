-- The rows that each stage reads, drops, adds and delivers.
-- uses: dated_field_results, dated_qc_results, dated_qc_bioresults, dated_qc_biosamples
-- uses: prepare_tables, chem_pairs, chem_qc_sheets, cal_dates
WITH dated(stage, sample_date) AS (
    SELECT 'results_dedup', sample_date FROM dated_field_results
    UNION ALL SELECT 'chem_pairs', sample_date FROM dated_qc_results
    UNION ALL SELECT 'bio_qc_results', sample_date FROM dated_qc_bioresults
    UNION ALL SELECT 'qc_biosamples', sample_date FROM dated_qc_biosamples
), inputs(stage, rows_in) AS (
    SELECT 'results_dedup', count(*) FROM field_results
    UNION ALL SELECT 'chem_pairs', count(*) FROM qc_results
    UNION ALL SELECT 'bio_qc_results', count(*) FROM qc_bioresults
    UNION ALL SELECT 'qc_biosamples', count(*) FROM qc_biosamples
    UNION ALL SELECT 'chem_merged', count(*) FROM chem_pairs
    UNION ALL SELECT 'chem_qc_sheets', count(*) FROM chem_screened
    UNION ALL SELECT 'bio_field_results', count(*) FROM bioresults
    UNION ALL SELECT 'bio_merged', count(*) FROM bio_qc_results
    UNION ALL SELECT 'locations_sampled', count(*) FROM locations
    UNION ALL SELECT 'cal_dates', count(*) FROM cal_log_rows
    UNION ALL SELECT 'qc_samples', count(*) FROM qc_samples
    UNION ALL SELECT 'analytes', count(*) FROM analytes
    UNION ALL SELECT 'taxa', count(*) FROM taxa
    UNION ALL SELECT 'sample_type_codes', count(*) FROM sample_type_codes
), outputs(stage, rows_out) AS (
    SELECT dataset, row_count FROM prepare_tables
    UNION ALL SELECT 'chem_pairs', count(*) FROM chem_pairs
    UNION ALL SELECT 'chem_qc_sheets', count(*) FROM chem_qc_sheets
    UNION ALL SELECT 'cal_dates', count(*) FROM cal_dates
), balances AS (
    SELECT i.stage, rows_in, rows_out, count(d.stage) - count(sample_date) AS undated,
           count(*) FILTER (year(sample_date) NOT BETWEEN 2022 AND 2025) AS out_of_range
    FROM inputs i JOIN outputs o ON o.stage = i.stage LEFT JOIN dated d ON d.stage = i.stage
    GROUP BY ALL
), causes AS (
    SELECT *, rows_in - undated - out_of_range - rows_out AS lost,
           if(stage IN ('results_dedup', 'chem_merged'), lost, 0) AS repeated,
           if(stage IN ('chem_pairs', 'bio_merged'), -lost, 0) AS added
    FROM balances
)
SELECT stage, rows_in, undated, out_of_range, repeated, lost - repeated + added AS unselected, added,
       rows_out
FROM causes
