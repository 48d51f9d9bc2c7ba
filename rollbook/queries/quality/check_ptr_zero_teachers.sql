-- uses: school_staffing
SELECT census_year, count(ptr) AS schools_with_ptr, count(*) FILTER (teachers <= 0) AS schools_without_teachers,
       coalesce(sum(pupils) FILTER (teachers <= 0), 0)::BIGINT AS pupils_without_teachers,
       count(ptr) FILTER (teachers <= 0) AS violations
FROM unnest([2023, 2024]) years(census_year) LEFT JOIN school_staffing USING (census_year)
GROUP BY census_year
