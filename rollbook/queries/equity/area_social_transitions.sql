-- uses: profile_rows, social_cells
WITH rated AS (
    SELECT rural_urban_label, social_category, gender, grade - (cell.census_year - 2023) AS from_grade,
           sum(if(cell.census_year = 2023, pupils, 0))::BIGINT AS enr_23,
           sum(if(cell.census_year = 2024, pupils, 0))::BIGINT AS enr_24,
           enr_24 / nullif(enr_23, 0) * 100 AS transition_rate
    FROM social_cells cell JOIN profile_rows p USING (pseudocode)
    WHERE p.census_year = 2023 AND from_grade IN (8, 10)
    GROUP BY rural_urban_label, social_category, gender, from_grade
)
SELECT own.*, urban.transition_rate - own.transition_rate AS gap_to_urban
FROM rated own
LEFT JOIN (FROM rated WHERE rural_urban_label = 'Urban') urban USING (social_category, gender, from_grade)
