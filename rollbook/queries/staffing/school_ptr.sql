-- uses: school_staffing
SELECT pseudocode, base_year.pupils AS total_enr_23, base_year.teachers AS total_tch_23, base_year.ptr AS ptr_23,
       next_year.pupils AS total_enr_24, next_year.teachers AS total_tch_24, next_year.ptr AS ptr_24
FROM (FROM school_staffing WHERE census_year = 2023) base_year
FULL JOIN (FROM school_staffing WHERE census_year = 2024) next_year USING (pseudocode)
