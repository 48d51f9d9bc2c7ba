-- uses: profile_rows, school_pupils
SELECT state, district, rural_urban_label, school_category, school_type, managment, count(*) AS school_count_24,
       sum(pupils)::BIGINT AS total_enr_24, sum(boys)::BIGINT AS total_boys_24, sum(girls)::BIGINT AS total_girls_24
FROM profile_rows JOIN school_pupils USING (census_year, pseudocode)
WHERE census_year = 2024
GROUP BY ALL
