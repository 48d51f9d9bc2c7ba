-- uses: profile_rows
WITH RECURSIVE listings AS (
    SELECT DISTINCT census_year, pseudocode, struct_pack(state, district) AS place
    FROM profile_rows
    WHERE state <> '' AND district <> ''
), links AS (
    SELECT DISTINCT a.place AS one, b.place AS other
    FROM listings a JOIN listings b ON a.pseudocode = b.pseudocode AND a.census_year <> b.census_year
), reach AS (
    SELECT place, place AS reached FROM listings
    UNION
    SELECT place, other FROM reach JOIN links ON reached = one
)
SELECT place.state, place.district, leader.state AS group_state, leader.district AS group_district,
       group_size, in_23, in_24
FROM (SELECT place, min(reached) AS leader, count(*) AS group_size FROM reach GROUP BY place)
JOIN (
    SELECT place, bool_or(census_year = 2023) AS in_23, bool_or(census_year = 2024) AS in_24
    FROM listings GROUP BY place
) USING (place)
