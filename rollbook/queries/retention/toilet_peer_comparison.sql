-- uses: school_master, school_cohorts
WITH used AS (
    SELECT state, girls_toilet_func, girls_rate,
           avg(girls_rate) FILTER (girls_toilet_func > 0)
               OVER (PARTITION BY state, district, rural_urban_label, school_category) AS peer_rate
    FROM school_master JOIN school_cohorts USING (pseudocode)
    WHERE c8_girls_23 > 0
)
SELECT state, count(*) AS schools, avg(girls_rate) AS rate_without, avg(peer_rate) AS rate_of_peers,
       rate_of_peers - rate_without AS gap_points
FROM used
WHERE girls_toilet_func <= 0 AND peer_rate IS NOT NULL
GROUP BY state
