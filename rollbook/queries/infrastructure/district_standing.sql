-- uses: school_master, district_transition_map
SELECT state, district, coalesce(pupils, 0)::BIGINT AS total_enr_23, infra_score,
       if(enr_c8_girls_23 > 0, girls_transition_rate, NULL) AS girls_transition
FROM district_transition_map
LEFT JOIN (
    SELECT state, district, sum(total_enr_23) AS pupils, sum(infra_score) / count(*) AS infra_score
    FROM school_master
    GROUP BY state, district
) USING (state, district)
WHERE state <> '' AND district <> ''
