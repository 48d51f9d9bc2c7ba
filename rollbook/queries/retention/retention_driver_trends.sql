-- uses: girls_retention_drivers
WITH points AS (
    SELECT driver, x, girls_transition_rate AS y
    FROM girls_retention_drivers UNPIVOT (x FOR driver IN (pct_schools_girls_toilet, female_tch_pct))
)
SELECT driver, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM unnest(['pct_schools_girls_toilet', 'female_tch_pct']) factors(driver) LEFT JOIN points USING (driver)
GROUP BY driver
