-- uses: profile_rows, school_pupils
WITH placements AS (
    SELECT pseudocode, state, district, bool_or(census_year = 2023) AS in_23, bool_or(census_year = 2024) AS in_24
    FROM profile_rows
    WHERE pseudocode IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN in_23 AND in_24 THEN 'stayed'
                   WHEN in_23 AND pseudocode IN (SELECT pseudocode FROM profile_24) THEN 'moved_out'
                   WHEN in_23 THEN 'closed'
                   WHEN pseudocode IN (SELECT pseudocode FROM profile_23) THEN 'moved_in'
                   ELSE 'opened' END AS status
    FROM placements
)
SELECT state, district, status, count(*) AS schools,
       coalesce(sum(base_year.pupils) FILTER (in_23), 0)::BIGINT AS enr_23,
       coalesce(sum(next_year.pupils) FILTER (in_24), 0)::BIGINT AS enr_24,
       enr_24 - enr_23 AS enr_change
FROM judged
LEFT JOIN (FROM school_pupils WHERE census_year = 2023) base_year USING (pseudocode)
LEFT JOIN (FROM school_pupils WHERE census_year = 2024) next_year USING (pseudocode)
GROUP BY state, district, status
