-- uses: school_master
WITH base_year AS (
    SELECT state, district, rural_urban_label, school_category, school_type, managment,
           count(*) AS school_count,
           sum(total_enr_23)::BIGINT AS total_enr_23,
           sum(total_boys_23)::BIGINT AS total_boys_23,
           sum(total_girls_23)::BIGINT AS total_girls_23,
           sum(total_tch)::BIGINT AS total_tch_23,
           sum(female_tch)::BIGINT AS total_female_tch_23,
           sum(total_class_rooms)::BIGINT AS total_classrooms,
           sum(classrooms_good)::BIGINT AS total_classrooms_good,
           sum(COLUMNS('^has_(.*)'))::BIGINT AS 'schools_with_\1',
           sum(girls_toilet_func)::BIGINT AS total_girls_toilet_func,
           sum(boys_toilet_func)::BIGINT AS total_boys_toilet_func,
           count(*) FILTER (girls_toilet_func > 0) AS schools_with_girls_toilet,
           avg(infra_score) AS avg_infra_score_23
    FROM school_master
    GROUP BY ALL
), next_year AS (
    SELECT state, district, rural_urban_label, school_category, school_type, managment,
           sum(pupils)::BIGINT AS total_enr_24, sum(boys)::BIGINT AS total_boys_24,
           sum(girls)::BIGINT AS total_girls_24, count(*) AS school_count_24
    FROM profile_rows JOIN school_pupils USING (census_year, pseudocode)
    WHERE census_year = 2024
    GROUP BY ALL
)
SELECT * REPLACE (
           coalesce(school_count, 0) AS school_count, coalesce(school_count_24, 0) AS school_count_24,
           coalesce(total_enr_23, 0) AS total_enr_23, coalesce(total_enr_24, 0) AS total_enr_24,
           coalesce(total_boys_23, 0) AS total_boys_23, coalesce(total_boys_24, 0) AS total_boys_24,
           coalesce(total_girls_23, 0) AS total_girls_23, coalesce(total_girls_24, 0) AS total_girls_24,
           coalesce(total_tch_23, 0) AS total_tch_23),
       if(total_enr_23 > 0, (total_enr_24 - total_enr_23) / total_enr_23 * 100, NULL) AS enr_growth_pct
FROM base_year FULL JOIN next_year USING (state, district, rural_urban_label, school_category, school_type, managment)
