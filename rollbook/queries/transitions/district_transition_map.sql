-- uses: cohort_transitions
SELECT *,
       CASE WHEN enr_c8_girls_23 <> 0 THEN least(enr_c9_girls_24 / enr_c8_girls_23 * 100, 100)
            WHEN enr_c9_girls_24 > 0 THEN 100 END AS girls_transition_rate
FROM (
    SELECT state, district, coalesce(sum(enr_c8_girls_23), 0)::BIGINT AS enr_c8_girls_23,
           coalesce(sum(enr_c9_girls_24), 0)::BIGINT AS enr_c9_girls_24
    FROM cohort_transitions
    WHERE state <> '' AND district <> ''
    GROUP BY state, district
)
