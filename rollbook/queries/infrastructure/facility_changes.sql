WITH amenities AS (
    SELECT census_year, pseudocode, amenity, coalesce(bool_or(shown), false) AS present
    FROM (
        SELECT census_year, pseudocode,
               electricity_availability = 1 AS electricity, library_availability = 1 AS library,
               playground_available = 1 AS playground, internet = 1 AS internet, comp_ict_lab_yn = 1 AS comp_lab,
               drinking_water_available = 1 AS drinking_water, total_girls_func_toilet > 0 AS girls_toilet,
               total_boys_func_toilet > 0 AS boys_toilet, smart_class_tv_tot > 0 AS smart_tv
        FROM (SELECT 2023 AS census_year, * FROM facility_23
              UNION ALL BY NAME SELECT 2024 AS census_year, * FROM facility_24)
    ) UNPIVOT INCLUDE NULLS (shown FOR amenity IN (COLUMNS(* EXCLUDE (census_year, pseudocode))))
    GROUP BY ALL
)
SELECT state, amenity,
       count(*) FILTER (was.present AND now.present) AS kept,
       count(*) FILTER (NOT was.present AND now.present) AS gained,
       count(*) FILTER (was.present AND NOT now.present) AS lost,
       count(*) FILTER (NOT was.present AND NOT now.present) AS lacking
FROM (FROM amenities WHERE census_year = 2023) was
JOIN (FROM amenities WHERE census_year = 2024) now USING (pseudocode, amenity)
JOIN (SELECT DISTINCT pseudocode, state FROM profile_24) USING (pseudocode)
GROUP BY state, amenity
