-- uses: social_rows
-- Each school's head counts per year.
SELECT census_year, pseudocode, sum(boys)::BIGINT AS boys, sum(girls)::BIGINT AS girls,
       sum(boys + girls)::BIGINT AS pupils
FROM social_rows
GROUP BY census_year, pseudocode
