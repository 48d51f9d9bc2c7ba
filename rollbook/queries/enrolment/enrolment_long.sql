-- uses: social_cells
SELECT census_year, pseudocode, social_category, grade, gender, sum(c.pupils)::BIGINT AS pupils
FROM social_cells c
GROUP BY ALL
HAVING sum(c.pupils) <> 0
