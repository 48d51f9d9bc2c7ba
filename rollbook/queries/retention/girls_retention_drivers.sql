-- uses: district_policy_indicators, district_transition_map
SELECT resources.*, enr_c8_girls_23, enr_c9_girls_24,
       schools_with_girls_toilet / nullif(school_count, 0) * 100 AS pct_schools_girls_toilet,
       girls_transition_rate,
       CASE WHEN total_tch_23 <> 0 THEN total_female_tch_23 / total_tch_23 * 100
            WHEN total_female_tch_23 = 0 THEN 0 END AS female_tch_pct
FROM (
    SELECT state, district, sum(school_count)::BIGINT AS school_count,
           coalesce(sum(schools_with_girls_toilet), 0)::BIGINT AS schools_with_girls_toilet,
           sum(total_tch_23)::BIGINT AS total_tch_23,
           coalesce(sum(total_female_tch_23), 0)::BIGINT AS total_female_tch_23
    FROM district_policy_indicators
    GROUP BY state, district
) resources
JOIN district_transition_map USING (state, district)
WHERE enr_c8_girls_23 > 50
