-- uses: profile_rows, social_cells
SELECT rural_urban_label, social_category, gender,
       sum(if(census_year = 2023, pupils, 0))::BIGINT AS enr_23,
       sum(if(census_year = 2024, pupils, 0))::BIGINT AS enr_24,
       enr_24 - enr_23 AS enr_change, if(enr_23 > 0, enr_change / enr_23 * 100, NULL) AS growth_pct
FROM social_cells JOIN profile_rows USING (census_year, pseudocode)
GROUP BY rural_urban_label, social_category, gender
