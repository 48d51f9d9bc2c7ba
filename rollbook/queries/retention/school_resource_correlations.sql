-- uses: school_master, school_cohorts
WITH points AS (
    SELECT resource, x, girls_rate AS y
    FROM (FROM school_master JOIN school_cohorts USING (pseudocode) WHERE c8_girls_23 > 0)
    UNPIVOT (x FOR resource IN (girls_toilet_func, female_tch))
)
SELECT resource, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r
FROM unnest(['girls_toilet_func', 'female_tch']) resources(resource) LEFT JOIN points USING (resource)
GROUP BY resource
