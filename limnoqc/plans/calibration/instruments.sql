-- The instruments with their codes, allowed days, first reading cell and reading names.
SELECT *
FROM (VALUES
    ('Specific Conductance', ['00094'], 7, 4,
     ['sc_temp', 'initial_sc', 'standard_sc', 'calibrated_sc']),
    ('pH', ['00400'], 7, 4,
     ['ph_temp', 'ph7_initial', 'ph7_standard', 'ph7_calibrated', 'ph4_initial', 'ph4_standard',
      'ph4_calibrated', 'ph10_initial', 'ph10_standard', 'ph10_calibrated']),
    ('DO', ['00299', '00301'], 0, 4,
     ['barom_pressure_mmhg', 'temp', 'initial_do_mgl', 'initial_do_pct', 'calibrated_do_mgl',
      'calibrated_do_pct']),
    ('ORP', ['00090'], 60, 5, ['orp_temp', 'orp_initial', 'orp_standard', 'orp_calibrated']),
    ('Chlorophyll', ['32241', '32244'], 60, 5,
     ['chl_temp', 'chl_rfu_0_init', 'chl_rfu_0_post', 'chl_rfu_initial', 'chl_rfu_standard',
      'chl_rfu_calibrated', 'chl_ugl_0_init', 'chl_ugl_0_post', 'chl_ugl_initial',
      'chl_ugl_standard', 'chl_ugl_calibrated']),
    ('Phycocyanin', ['32242'], 60, 5,
     ['pc_rfu_temp', 'pc_rfu_0_init', 'pc_rfu_0_post', 'pc_rfu_initial', 'pc_rfu_standard',
      'pc_rfu_calibrated']),
    ('Turbidity', ['00076'], 60, 5,
     ['turb_temp', 'turb_0_initial', 'turb_0_calibrated', 'turb_124_initial',
      'turb_124_calibrated'])
) AS listed(instrument, codes, allowed_days, first_cell, readings)
