-- uses: profile_rows, school_pupils
SELECT pseudocode, state, district, block, rural_urban_label, school_category, school_type, managment,
       coalesce(total_class_rooms, 0) AS total_class_rooms,
       coalesce(classrooms_in_good_condition, 0) AS classrooms_good,
       coalesce(total_girls_func_toilet, 0) AS girls_toilet_func,
       coalesce(total_boys_func_toilet, 0) AS boys_toilet_func,
       if(electricity_availability = 1, 1, 0) AS has_electricity,
       if(library_availability = 1, 1, 0) AS has_library,
       if(playground_available = 1, 1, 0) AS has_playground,
       if(internet = 1, 1, 0) AS has_internet,
       if(comp_ict_lab_yn = 1, 1, 0) AS has_comp_lab,
       if(smart_class_tv_tot > 0, 1, 0) AS has_smart_tv,
       has_electricity + has_library + has_playground + has_internet + has_comp_lab
           + if(girls_toilet_func > 0, 1, 0) + if(boys_toilet_func > 0, 1, 0) AS infra_score,
       coalesce(total_tch, 0) AS total_tch, coalesce(female, 0) AS female_tch,
       boys AS total_boys_23, girls AS total_girls_23, pupils AS total_enr_23
FROM profile_rows
JOIN school_pupils USING (census_year, pseudocode)
JOIN facility_23 USING (pseudocode)
JOIN teacher_23 USING (pseudocode)
WHERE census_year = 2023
