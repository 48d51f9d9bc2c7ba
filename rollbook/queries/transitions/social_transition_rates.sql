-- uses: social_transition_wide
SELECT social_category, 'Boys' AS gender, enr_c8_boys_23 AS enr_c8_23, enr_c9_boys_24 AS enr_c9_24,
       tr_8_9_boys AS transition_rate
FROM social_transition_wide
UNION ALL
SELECT social_category, 'Girls', enr_c8_girls_23, enr_c9_girls_24, tr_8_9_girls FROM social_transition_wide
