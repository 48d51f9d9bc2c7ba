-- uses: school_master
WITH blocks AS (
    SELECT state, district, block, count(*) AS schools, count(*) FILTER (girls_toilet_func > 0) AS equipped,
           sum(if(girls_toilet_func > 0, 0, total_girls_23))::BIGINT AS girls_without_toilet
    FROM school_master
    WHERE state <> '' AND district <> '' AND block <> ''
    GROUP BY ALL
), districts AS (
    SELECT state, district, sum(schools) AS all_schools, sum(equipped) AS all_equipped FROM blocks GROUP BY ALL
)
SELECT state, district, block,
       row_number() OVER (PARTITION BY state, district ORDER BY girls_without_toilet DESC, block)::INTEGER AS rank,
       schools, girls_without_toilet, equipped / schools * 100 AS pct_schools_girls_toilet,
       all_equipped / all_schools * 100 AS district_pct
FROM blocks JOIN districts USING (state, district)
WHERE equipped * all_schools < all_equipped * schools
