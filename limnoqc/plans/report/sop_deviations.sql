-- What broke procedure, by station and day.
-- uses: probe_readings, cal_dates, result_discrepancies, qc_link_outcomes, chem_screened
-- uses: bray_curtis
WITH crewed AS (
    SELECT r.loc_id, r.sample_num, r.instrument, count(w.workbook) AS workbooks,
           count(c.cal_date) AS valid_dates
    FROM probe_readings r
    LEFT JOIN sample_crews w ON w.loc_id = r.loc_id AND w.sample_num = r.sample_num
    LEFT JOIN cal_dates c ON c.workbook = w.workbook AND c.instrument = r.instrument
                         AND c.cal_date BETWEEN r.sample_date - r.allowed_days AND r.sample_date
    GROUP BY ALL
), findings(loc_id, finding, id, subject) AS (
    SELECT loc_id, if(workbooks = 0, 'no_crew', 'uncalibrated'), sample_num, instrument
    FROM crewed WHERE valid_dates = 0
    UNION ALL SELECT loc_id, 'result_disputed', sample_num, storet_num FROM result_discrepancies
    UNION ALL SELECT loc_id, 'qc_unlinked', qc_sample, storet_num FROM qc_link_outcomes
              WHERE outcome IN ('no_qc_sample', 'no_field_result')
    UNION ALL SELECT loc_id, 'blank_failed', qc_sample, storet_num FROM chem_screened
              WHERE qc_failed_overall = 'Fail' AND qc_type IN ('FBLK', 'RNS', 'TBLK')
    UNION ALL SELECT loc_id, 'replicate_failed', qc_sample, storet_num FROM chem_screened
              WHERE qc_failed_overall = 'Fail' AND qc_type IN ('DDL', 'DUP', 'SPL')
    UNION ALL SELECT loc_id, 'plankton_failed', og_sample, sample_type FROM bray_curtis
              WHERE is_fail
)
SELECT loc_id, try_strptime(regexp_extract(id, '^[0-9]{8}'), '%Y%m%d')::DATE AS sample_date,
       finding, count(DISTINCT id) AS sample_count,
       coalesce(string_agg(DISTINCT subject, ', ' ORDER BY subject), '') AS subjects
FROM findings
WHERE year(sample_date) BETWEEN 2022 AND 2025
GROUP BY ALL
