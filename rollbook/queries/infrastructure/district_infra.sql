-- uses: district_policy_indicators
SELECT state, district, sum(school_count)::BIGINT AS school_count, sum(total_enr_23)::BIGINT AS total_enr_23,
       avg(avg_infra_score_23) AS avg_infra_score_23
FROM district_policy_indicators
WHERE state <> '' AND district <> ''
GROUP BY state, district
