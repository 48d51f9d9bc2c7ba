-- uses: school_cohorts
SELECT pseudocode, c8_enr_23, c9_enr_24, c10_enr_23, c11_enr_24,
       if(c8_enr_23 > 0, least(c9_enr_24 / c8_enr_23 * 100, 100), NULL) AS c8_transition_rate,
       if(c10_enr_23 > 0, least(c11_enr_24 / c10_enr_23 * 100, 100), NULL) AS c10_transition_rate
FROM school_cohorts
WHERE in_base_year
