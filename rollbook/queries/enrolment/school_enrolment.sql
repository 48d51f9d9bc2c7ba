-- uses: social_rows
SELECT pseudocode,
       sum(boys + girls) FILTER (census_year = 2023)::BIGINT AS total_enr_23,
       sum(boys) FILTER (census_year = 2023)::BIGINT AS total_boys_23,
       sum(girls) FILTER (census_year = 2023)::BIGINT AS total_girls_23,
       sum(boys + girls) FILTER (census_year = 2024)::BIGINT AS total_enr_24,
       sum(boys) FILTER (census_year = 2024)::BIGINT AS total_boys_24,
       sum(girls) FILTER (census_year = 2024)::BIGINT AS total_girls_24,
       sum(c8_b) FILTER (census_year = 2023)::BIGINT AS enr_c8_boys_23,
       sum(c8_g) FILTER (census_year = 2023)::BIGINT AS enr_c8_girls_23,
       sum(c9_b) FILTER (census_year = 2024)::BIGINT AS enr_c9_boys_24,
       sum(c9_g) FILTER (census_year = 2024)::BIGINT AS enr_c9_girls_24,
       sum(c10_b) FILTER (census_year = 2023)::BIGINT AS enr_c10_boys_23,
       sum(c10_g) FILTER (census_year = 2023)::BIGINT AS enr_c10_girls_23,
       sum(c11_b) FILTER (census_year = 2024)::BIGINT AS enr_c11_boys_24,
       sum(c11_g) FILTER (census_year = 2024)::BIGINT AS enr_c11_girls_24
FROM social_rows
GROUP BY pseudocode
