-- uses: national_summary, retention_driver_trends, anemia_transition_trend
SELECT metric, value::DOUBLE AS value
FROM (VALUES
    ('segment_rows', (SELECT count(*) FROM district_policy_indicators)),
    ('cohort_rows', (SELECT count(*) FROM cohort_transitions)),
    ('anemia_rows', (SELECT count(*) FROM state_anemia)),
    ('total_schools', (SELECT total_schools FROM national_summary)),
    ('total_enr_23', (SELECT total_enr_23 FROM national_summary)),
    ('total_enr_24', (SELECT total_enr_24 FROM national_summary)),
    ('national_ptr', (SELECT national_ptr FROM national_summary)),
    ('toilet_corr', (SELECT r FROM retention_driver_trends WHERE driver = 'pct_schools_girls_toilet')),
    ('female_tch_corr', (SELECT r FROM retention_driver_trends WHERE driver = 'female_tch_pct')),
    ('anemia_corr', (SELECT r FROM anemia_transition_trend))
) figures(metric, value)
