-- uses: cohort_transitions
SELECT *,
       enr_c9_boys_24 / nullif(enr_c8_boys_23, 0) * 100 AS tr_8_9_boys,
       enr_c9_girls_24 / nullif(enr_c8_girls_23, 0) * 100 AS tr_8_9_girls,
       enr_c11_boys_24 / nullif(enr_c10_boys_23, 0) * 100 AS tr_10_11_boys,
       enr_c11_girls_24 / nullif(enr_c10_girls_23, 0) * 100 AS tr_10_11_girls
FROM (SELECT coalesce(sum(COLUMNS('^enr_.*')), 0)::BIGINT AS '\0' FROM cohort_transitions)
