-- uses: profile_rows, social_rows
SELECT state, district, social_category, rural_urban_label,
       sum(c8_b) FILTER (s.census_year = 2023)::BIGINT AS enr_c8_boys_23,
       sum(c8_g) FILTER (s.census_year = 2023)::BIGINT AS enr_c8_girls_23,
       sum(c9_b) FILTER (s.census_year = 2024)::BIGINT AS enr_c9_boys_24,
       sum(c9_g) FILTER (s.census_year = 2024)::BIGINT AS enr_c9_girls_24,
       sum(c10_b) FILTER (s.census_year = 2023)::BIGINT AS enr_c10_boys_23,
       sum(c10_g) FILTER (s.census_year = 2023)::BIGINT AS enr_c10_girls_23,
       sum(c11_b) FILTER (s.census_year = 2024)::BIGINT AS enr_c11_boys_24,
       sum(c11_g) FILTER (s.census_year = 2024)::BIGINT AS enr_c11_girls_24,
       if(enr_c8_boys_23 > 0, least(100, enr_c9_boys_24 / enr_c8_boys_23 * 100), NULL)
           AS transition_rate_8_9_boys,
       if(enr_c8_girls_23 > 0, least(100, enr_c9_girls_24 / enr_c8_girls_23 * 100), NULL)
           AS transition_rate_8_9_girls,
       if(enr_c10_boys_23 > 0, least(100, enr_c11_boys_24 / enr_c10_boys_23 * 100), NULL)
           AS transition_rate_10_11_boys,
       if(enr_c10_girls_23 > 0, least(100, enr_c11_girls_24 / enr_c10_girls_23 * 100), NULL)
           AS transition_rate_10_11_girls
FROM social_rows s JOIN profile_rows p ON s.pseudocode = p.pseudocode AND p.census_year = 2023
GROUP BY state, district, social_category, rural_urban_label
