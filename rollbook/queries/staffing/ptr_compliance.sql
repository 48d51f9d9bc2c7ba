-- uses: school_staffing
SELECT state, district, ptr_limit, count(*) AS schools,
       count(*) FILTER (teachers <= 0) AS schools_without_teachers,
       count(*) FILTER (teachers > 0 AND pupils > ptr_limit::BIGINT * teachers) AS schools_violating,
       schools_violating / nullif(count(*) FILTER (teachers > 0), 0) * 100 AS pct_violating
FROM profile_23
JOIN school_staffing USING (pseudocode)
JOIN code_book ON code_set = 'school_category' AND code = school_category
WHERE census_year = 2023 AND ptr_limit IS NOT NULL AND pupils IS NOT NULL AND teachers IS NOT NULL
GROUP BY state, district, ptr_limit
