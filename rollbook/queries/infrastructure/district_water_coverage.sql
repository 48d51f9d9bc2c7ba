-- uses: school_pupils
SELECT state, district, count(*) AS school_count,
       count(*) FILTER (drinking_water_available = 1) AS schools_with_water,
       schools_with_water / school_count * 100 AS pct_schools_water, sum(pupils)::BIGINT AS total_enr_23,
       sum(if(drinking_water_available = 1, 0, pupils))::BIGINT AS pupils_without_water
FROM profile_23
JOIN facility_23 USING (pseudocode)
JOIN teacher_23 USING (pseudocode)
JOIN school_pupils USING (pseudocode)
WHERE census_year = 2023
GROUP BY state, district
