-- Sampling days with the valid calibration date of each instrument used.
-- uses: trip_days, calibration_status
SELECT d.sample_date, d.collected_parameters, d.storet_collected,
       max(last_cal_date) FILTER (instrument = 'Specific Conductance') AS spec_cond_cal_date,
       max(last_cal_date) FILTER (instrument = 'pH') AS ph_cal_date,
       max(last_cal_date) FILTER (instrument = 'DO') AS do_cal_date,
       max(last_cal_date) FILTER (instrument = 'ORP') AS orp_cal_date,
       max(last_cal_date) FILTER (instrument = 'Chlorophyll') AS chl_cal_date,
       max(last_cal_date) FILTER (instrument = 'Phycocyanin') AS phyco_cal_date,
       max(last_cal_date) FILTER (instrument = 'Turbidity') AS turb_cal_date,
       d.storet_collected IN ('00299', '00301', '00299, 00301') AS is_lake_profile
FROM trip_days d
LEFT JOIN calibration_status s ON s.sample_date = d.sample_date AND s.status = 'valid'
GROUP BY ALL
