-- The size of each dataset of the complete report, and its rows that need attention.
-- uses: issue_summary, samples_collected_vs_projected, sop_deviations
SELECT dataset, row_count, flagged_count FROM issue_summary
UNION ALL SELECT 'samples_collected_vs_projected', count(*), count(*) FILTER (shortfall > 0)
          FROM samples_collected_vs_projected
UNION ALL SELECT 'sop_deviations', count(*), count(*) FROM sop_deviations
