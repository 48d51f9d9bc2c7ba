-- uses: school_pupils, school_cohorts
WITH scored AS (
    SELECT pupils, coalesce(total_tch, 0) AS teachers, c8_girls_23, c9_girls_24,
           if(electricity_availability = 1, 1, 0) + if(library_availability = 1, 1, 0)
               + if(playground_available = 1, 1, 0) + if(internet = 1, 1, 0) + if(comp_ict_lab_yn = 1, 1, 0)
               + if(drinking_water_available = 1, 1, 0) + if(total_girls_func_toilet > 0, 1, 0)
               + if(total_boys_func_toilet > 0, 1, 0) AS points,
           points - if(drinking_water_available = 1, 1, 0) AS without_water,
           points - if(internet = 1, 1, 0) AS without_internet,
           points - if(library_availability = 1, 1, 0) AS without_library
    FROM profile_23
    JOIN facility_23 USING (pseudocode)
    JOIN teacher_23 USING (pseudocode)
    JOIN school_pupils USING (pseudocode)
    JOIN school_cohorts USING (pseudocode)
    WHERE census_year = 2023
)
SELECT definition, infra_score, count(*) AS schools, sum(pupils)::BIGINT AS total_enr_23, avg(pupils) AS mean_enrolment,
       if(sum(teachers) > 0, sum(pupils) / sum(teachers), NULL) AS ptr,
       if(sum(c8_girls_23) > 0, least(sum(c9_girls_24) / sum(c8_girls_23) * 100, 100), NULL) AS tr_8_9_girls
FROM scored UNPIVOT (infra_score FOR definition IN (without_water, without_internet, without_library))
GROUP BY definition, infra_score
