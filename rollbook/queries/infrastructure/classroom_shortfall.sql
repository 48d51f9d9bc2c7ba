-- uses: social_rows
WITH reported AS (
    SELECT pseudocode, max(total_class_rooms)::BIGINT AS rooms, max(classrooms_in_good_condition) AS good
    FROM facility_23
    WHERE total_class_rooms >= 0
    GROUP BY pseudocode
), enrolled AS (
    SELECT pseudocode, sum(boys + girls) AS pupils, count(*) <= 12 AS ordinary
    FROM social_rows
    WHERE census_year = 2023
    GROUP BY pseudocode
)
SELECT state, district, count(*) FILTER (ordinary) AS schools, sum(if(ordinary, rooms, 0))::BIGINT AS classrooms,
       sum(pupils) FILTER (ordinary) / nullif(classrooms, 0) AS pupils_per_classroom,
       count(*) FILTER (ordinary AND pupils > 40 * rooms) AS crowded_schools,
       sum(if(ordinary, greatest(ceil(pupils / 40) - rooms, 0), 0))::BIGINT AS rooms_to_build,
       sum(if(ordinary AND good BETWEEN 0 AND rooms, rooms - good, 0))::BIGINT AS rooms_to_repair,
       count(*) FILTER (NOT ordinary) AS catch_all_codes, sum(if(ordinary, 0, pupils))::BIGINT AS catch_all_pupils
FROM (SELECT DISTINCT pseudocode, state, district FROM profile_23 WHERE state <> '' AND district <> '')
JOIN reported USING (pseudocode)
JOIN enrolled USING (pseudocode)
WHERE pupils > 0
GROUP BY state, district
