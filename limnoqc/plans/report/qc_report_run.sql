-- The table of contents of the report.
-- uses: locations_sampled, bio_summary, calibration_sheet, sheet_stats_by_location
-- uses: sheet_stats_by_parameter, sheet_stats_by_year, sheet_stats_overall, sheet_rpd_stats
SELECT 'chem_qc_sheets' AS dataset, sheet, count(*) AS row_count,
       count(*) FILTER (is_fail) AS fail_count
FROM chem_qc_sheets GROUP BY sheet
UNION ALL SELECT 'sheet_stats_by_location', sheet, count(*), NULL
          FROM sheet_stats_by_location GROUP BY sheet
UNION ALL SELECT 'sheet_stats_by_parameter', sheet, count(*), NULL
          FROM sheet_stats_by_parameter GROUP BY sheet
UNION ALL SELECT 'sheet_stats_by_year', sheet, count(*), NULL
          FROM sheet_stats_by_year GROUP BY sheet
UNION ALL SELECT 'sheet_stats_overall', sheet, count(*), NULL
          FROM sheet_stats_overall GROUP BY sheet
UNION ALL SELECT 'sheet_rpd_stats', sheet, count(*), NULL
          FROM sheet_rpd_stats GROUP BY sheet
UNION ALL SELECT 'locations_sampled', NULL, count(*), NULL FROM locations_sampled
UNION ALL SELECT 'bio_merged', NULL, count(*), NULL FROM bio_merged
UNION ALL SELECT 'bray_curtis', NULL, count(*), count(*) FILTER (is_fail) FROM bray_curtis
UNION ALL SELECT 'bio_summary', NULL, count(*), NULL FROM bio_summary
UNION ALL
SELECT 'calibration_sheet', NULL, count(*), NULL FROM calibration_sheet WHERE NOT is_lake_profile
