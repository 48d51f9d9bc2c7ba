-- uses: district_policy_indicators
SELECT state, school_type,
       sum(f.school_count)::BIGINT AS school_count,
       coalesce(sum(total_enr_23) / nullif(sum(total_tch_23), 0), 0) AS ptr,
       coalesce(sum(schools_with_electricity) / nullif(sum(f.school_count), 0) * 100, 0) AS pct_schools_electricity,
       coalesce(sum(schools_with_girls_toilet) / nullif(sum(f.school_count), 0) * 100, 0) AS pct_schools_girls_toilet,
       coalesce((sum(total_enr_24) - sum(total_enr_23)) / nullif(sum(total_enr_23), 0) * 100, 0) AS enrolment_growth,
       coalesce(sum(avg_infra_score_23 * f.school_count) / nullif(sum(f.school_count), 0), 0) AS weighted_infra_score
FROM district_policy_indicators f
WHERE rural_urban_label = 'Rural'
  AND managment IN (SELECT code FROM code_book WHERE code_set = 'managment' AND label = 'Government')
GROUP BY state, school_type
