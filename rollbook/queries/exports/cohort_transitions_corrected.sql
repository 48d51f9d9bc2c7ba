-- uses: profile_rows, social_rows
WITH homes AS (
    SELECT DISTINCT ON (pseudocode) pseudocode, state, district, rural_urban_label
    FROM profile_rows
    ORDER BY census_year, state NULLS LAST, district NULLS LAST, rural_urban_label
)
SELECT state, district, social_category, rural_urban_label,
       sum(if(census_year = 2023, c8_b, 0))::BIGINT AS enr_c8_boys_23,
       sum(if(census_year = 2023, c8_g, 0))::BIGINT AS enr_c8_girls_23,
       sum(if(census_year = 2024, c9_b, 0))::BIGINT AS enr_c9_boys_24,
       sum(if(census_year = 2024, c9_g, 0))::BIGINT AS enr_c9_girls_24,
       sum(if(census_year = 2023, c10_b, 0))::BIGINT AS enr_c10_boys_23,
       sum(if(census_year = 2023, c10_g, 0))::BIGINT AS enr_c10_girls_23,
       sum(if(census_year = 2024, c11_b, 0))::BIGINT AS enr_c11_boys_24,
       sum(if(census_year = 2024, c11_g, 0))::BIGINT AS enr_c11_girls_24,
       if(enr_c8_boys_23 > 0, least(100, enr_c9_boys_24 / enr_c8_boys_23 * 100), NULL)
           AS transition_rate_8_9_boys,
       if(enr_c8_girls_23 > 0, least(100, enr_c9_girls_24 / enr_c8_girls_23 * 100), NULL)
           AS transition_rate_8_9_girls,
       if(enr_c10_boys_23 > 0, least(100, enr_c11_boys_24 / enr_c10_boys_23 * 100), NULL)
           AS transition_rate_10_11_boys,
       if(enr_c10_girls_23 > 0, least(100, enr_c11_girls_24 / enr_c10_girls_23 * 100), NULL)
           AS transition_rate_10_11_girls
FROM social_rows JOIN homes USING (pseudocode)
GROUP BY state, district, social_category, rural_urban_label
