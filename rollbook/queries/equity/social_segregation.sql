-- uses: profile_rows, social_rows
WITH counted AS (
    SELECT census_year, pseudocode, social_category, sum(boys + girls) AS enrolled FROM social_rows GROUP BY ALL
), cells AS (
    SELECT *, greatest(enrolled, 0) AS a,
           sum(a) OVER (PARTITION BY census_year, pseudocode, state, district) - a AS b
    FROM (SELECT DISTINCT census_year, pseudocode, state, district,
                 unnest(['General', 'SC', 'ST', 'OBC']) AS social_category
          FROM profile_rows
          WHERE state <> '' AND district <> '')
    LEFT JOIN counted USING (census_year, pseudocode, social_category)
), shares AS (
    SELECT *, a / nullif(sum(a) OVER pooled, 0) AS own_share, b / nullif(sum(b) OVER pooled, 0) AS other_share
    FROM cells
    WHERE a + b > 0
    WINDOW pooled AS (PARTITION BY census_year, state, district, social_category)
)
SELECT census_year, state, district, social_category, count(*) AS schools, sum(a)::BIGINT AS pupils,
       sum(abs(own_share - other_share)) / 2 AS dissimilarity, sum(own_share * a / (a + b)) AS isolation
FROM shares
GROUP BY ALL
