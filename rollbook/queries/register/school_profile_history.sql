-- uses: profile_rows
WITH chosen AS (
    SELECT DISTINCT ON (census_year, pseudocode) census_year, pseudocode,
           struct_pack(state, district, block, rural_urban, school_category, school_type, managment) AS traits
    FROM profile_rows
    WHERE pseudocode IS NOT NULL
    ORDER BY state NULLS LAST, district NULLS LAST, block NULLS LAST, rural_urban NULLS LAST,
             school_category NULLS LAST, school_type NULLS LAST, managment NULLS LAST
), pairs AS (
    SELECT pseudocode, base_year.traits AS was, next_year.traits AS now
    FROM (FROM chosen WHERE census_year = 2023) base_year
    FULL JOIN (FROM chosen WHERE census_year = 2024) next_year USING (pseudocode)
)
SELECT pseudocode, 2023 AS valid_from, if(was IS DISTINCT FROM now, 2024, NULL) AS valid_to,
       CASE WHEN now IS NULL THEN 'closed' WHEN was IS DISTINCT FROM now THEN 'changed' END AS end_reason, unnest(was)
FROM pairs
WHERE was IS NOT NULL
UNION ALL
SELECT pseudocode, 2024, NULL, NULL, unnest(now) FROM pairs WHERE now IS NOT NULL AND was IS DISTINCT FROM now
