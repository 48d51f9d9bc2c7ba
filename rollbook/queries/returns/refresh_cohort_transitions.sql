-- uses: profile_rows, restated_enrolment
SELECT state, district, ['General', 'SC', 'ST', 'OBC'][item_id] AS social_category, rural_urban_label,
       sum(coalesce(c8_b, 0)) FILTER (e.census_year = 2023)::BIGINT AS enr_c8_boys_23,
       sum(coalesce(c8_g, 0)) FILTER (e.census_year = 2023)::BIGINT AS enr_c8_girls_23,
       sum(coalesce(c9_b, 0)) FILTER (e.census_year = 2024)::BIGINT AS enr_c9_boys_24,
       sum(coalesce(c9_g, 0)) FILTER (e.census_year = 2024)::BIGINT AS enr_c9_girls_24,
       sum(coalesce(c10_b, 0)) FILTER (e.census_year = 2023)::BIGINT AS enr_c10_boys_23,
       sum(coalesce(c10_g, 0)) FILTER (e.census_year = 2023)::BIGINT AS enr_c10_girls_23,
       sum(coalesce(c11_b, 0)) FILTER (e.census_year = 2024)::BIGINT AS enr_c11_boys_24,
       sum(coalesce(c11_g, 0)) FILTER (e.census_year = 2024)::BIGINT AS enr_c11_girls_24,
       if(enr_c8_boys_23 > 0, least(100, enr_c9_boys_24 / enr_c8_boys_23 * 100), NULL)
           AS transition_rate_8_9_boys,
       if(enr_c8_girls_23 > 0, least(100, enr_c9_girls_24 / enr_c8_girls_23 * 100), NULL)
           AS transition_rate_8_9_girls,
       if(enr_c10_boys_23 > 0, least(100, enr_c11_boys_24 / enr_c10_boys_23 * 100), NULL)
           AS transition_rate_10_11_boys,
       if(enr_c10_girls_23 > 0, least(100, enr_c11_girls_24 / enr_c10_girls_23 * 100), NULL)
           AS transition_rate_10_11_girls
FROM (FROM enrolment_rows WHERE census_year = 2023 UNION ALL BY NAME FROM restated_enrolment) e
JOIN profile_rows p ON e.pseudocode = p.pseudocode AND p.census_year = 2023
WHERE item_group = 1 AND item_id BETWEEN 1 AND 4
GROUP BY state, district, social_category, rural_urban_label
