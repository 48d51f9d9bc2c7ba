-- uses: social_cells
WITH counted AS (
    SELECT state AS of_state, social_category AS of_category, gender AS of_gender,
           sum(if(census_year = 2023 AND grade = 8, pupils, 0)) AS c8,
           sum(if(census_year = 2024 AND grade = 9, pupils, 0)) AS c9
    FROM social_cells JOIN profile_23 USING (pseudocode)
    GROUP BY ALL
), places AS (
    SELECT 'nation' AS place_level, NULL AS state UNION SELECT 'state', of_state FROM counted WHERE of_state <> ''
)
SELECT place_level, state, social_category, gender,
       sum(if(of_category = social_category, c8, 0))::BIGINT AS enr_c8_23,
       sum(if(of_category = social_category, c9, 0))::BIGINT AS enr_c9_24,
       enr_c9_24 / nullif(enr_c8_23, 0) * 100 AS transition_rate,
       sum(if(of_category IN ('General', 'OBC'), c9, 0))
           / nullif(sum(if(of_category IN ('General', 'OBC'), c8, 0)), 0) * 100 AS general_obc_rate,
       general_obc_rate - transition_rate AS deficit_points
FROM (SELECT *, unnest(['Boys', 'Girls', 'All']) AS gender
      FROM (SELECT *, unnest(['SC', 'ST']) AS social_category FROM places))
LEFT JOIN counted ON (place_level = 'nation' OR state = of_state) AND gender IN ('All', of_gender)
GROUP BY place_level, state, social_category, gender
