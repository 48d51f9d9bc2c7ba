-- uses: social_cells
-- Both years' pupils by base-year district, gender and grade.
SELECT state, district, gender, grade,
       sum(if(census_year = 2023, pupils, 0)) AS pupils_23, sum(if(census_year = 2024, pupils, 0)) AS pupils_24
FROM social_cells JOIN profile_23 USING (pseudocode)
GROUP BY ALL
