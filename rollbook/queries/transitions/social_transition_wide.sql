-- uses: cohort_transitions
SELECT social_category, enr_c8_boys_23, enr_c8_girls_23, enr_c9_boys_24, enr_c9_girls_24,
       enr_c9_boys_24 / nullif(enr_c8_boys_23, 0) * 100 AS tr_8_9_boys,
       enr_c9_girls_24 / nullif(enr_c8_girls_23, 0) * 100 AS tr_8_9_girls
FROM (SELECT social_category, coalesce(sum(COLUMNS('^enr_.*')), 0)::BIGINT AS '\0' FROM cohort_transitions GROUP BY ALL)
