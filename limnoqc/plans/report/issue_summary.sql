-- Each dataset of the ordinary report: its rows, those needing attention, and what its stage read.
-- uses: qc_report_run, calibration_status, stage_row_counts
WITH sizes AS (
    SELECT dataset, coalesce(sum(row_count), 0)::BIGINT AS row_count,
           CASE WHEN dataset IN ('bray_curtis', 'chem_qc_sheets')
                THEN coalesce(sum(fail_count), 0)::BIGINT END AS flagged_count
    FROM unnest(['locations_sampled', 'bio_merged', 'bray_curtis', 'bio_summary', 'calibration_sheet',
                 'chem_qc_sheets', 'sheet_stats_by_location', 'sheet_stats_by_parameter',
                 'sheet_stats_by_year', 'sheet_stats_overall', 'sheet_rpd_stats']) AS names(dataset)
    LEFT JOIN qc_report_run USING (dataset)
    GROUP BY dataset
    UNION ALL SELECT 'calibration_status', count(*), count(*) FILTER (status IN ('expired', 'missing'))
              FROM calibration_status
    UNION ALL SELECT 'stage_row_counts', count(*), NULL FROM stage_row_counts
)
SELECT sizes.*, rows_in FROM sizes LEFT JOIN stage_row_counts ON stage = dataset
