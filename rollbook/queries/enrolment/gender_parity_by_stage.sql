-- uses: profile_rows, social_cells
SELECT census_year, state,
       CASE WHEN grade = 0 THEN 'pre_primary' WHEN grade <= 5 THEN 'primary' WHEN grade <= 8 THEN 'upper_primary'
            WHEN grade <= 10 THEN 'secondary' ELSE 'senior_secondary' END AS stage,
       sum(pupils) FILTER (gender = 'Boys')::BIGINT AS boys, sum(pupils) FILTER (gender = 'Girls')::BIGINT AS girls,
       if(boys > 0, girls / boys * 100, NULL) AS girls_per_100_boys
FROM social_cells JOIN profile_rows USING (census_year, pseudocode)
WHERE state <> ''
GROUP BY census_year, state, stage
