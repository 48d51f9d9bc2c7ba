-- uses: cohort_transitions
SELECT *,
       CASE WHEN enr_c8_boys_23 <> 0 THEN least(enr_c9_boys_24 / enr_c8_boys_23 * 100, 100)
            WHEN enr_c9_boys_24 > 0 THEN 100 END AS tr_8_9_boys,
       CASE WHEN enr_c8_girls_23 <> 0 THEN least(enr_c9_girls_24 / enr_c8_girls_23 * 100, 100)
            WHEN enr_c9_girls_24 > 0 THEN 100 END AS tr_8_9_girls,
       CASE WHEN enr_c10_boys_23 <> 0 THEN least(enr_c11_boys_24 / enr_c10_boys_23 * 100, 100)
            WHEN enr_c11_boys_24 > 0 THEN 100 END AS tr_10_11_boys,
       CASE WHEN enr_c10_girls_23 <> 0 THEN least(enr_c11_girls_24 / enr_c10_girls_23 * 100, 100)
            WHEN enr_c11_girls_24 > 0 THEN 100 END AS tr_10_11_girls
FROM (SELECT state, coalesce(sum(COLUMNS('^enr_.*')), 0)::BIGINT AS '\0' FROM cohort_transitions GROUP BY state)
WHERE state <> ''
