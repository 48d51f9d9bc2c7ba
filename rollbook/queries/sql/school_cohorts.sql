-- uses: social_rows
-- Each school's grades before and after the transitions, with 0 for a year without rows.
SELECT pseudocode, bool_or(census_year = 2023) AS in_base_year,
       sum(if(census_year = 2023, c8_g, 0))::BIGINT AS c8_girls_23,
       sum(if(census_year = 2023, c9_g, 0))::BIGINT AS c9_girls_23,
       sum(if(census_year = 2024, c9_g, 0))::BIGINT AS c9_girls_24,
       sum(if(census_year = 2023, c8_b + c8_g, 0))::BIGINT AS c8_enr_23,
       sum(if(census_year = 2024, c9_b + c9_g, 0))::BIGINT AS c9_enr_24,
       sum(if(census_year = 2023, c10_b + c10_g, 0))::BIGINT AS c10_enr_23,
       sum(if(census_year = 2024, c11_b + c11_g, 0))::BIGINT AS c11_enr_24,
       if(c8_girls_23 > 0, least(c9_girls_24 / c8_girls_23 * 100, 100), NULL) AS girls_rate
FROM social_rows
GROUP BY pseudocode
