-- uses: census_rows, school_pupils
WITH listed AS (
    SELECT 2000 + table_name[-2:]::INTEGER AS census_year, pseudocode,
           bool_or(table_name LIKE 'profile%') AS in_profile,
           bool_or(table_name LIKE 'facility%') AS in_facility, bool_or(table_name LIKE 'teacher%') AS in_teacher
    FROM census_rows
    WHERE pseudocode IS NOT NULL
    GROUP BY ALL
)
SELECT census_year, in_profile, in_facility, in_teacher, p.pupils IS NOT NULL AS in_enrolment,
       in_profile AND p.pupils IS NOT NULL AND (census_year = 2024 OR in_facility AND in_teacher) AS in_policy_fact,
       count(*) AS schools, coalesce(sum(p.pupils), 0)::BIGINT AS pupils
FROM listed LEFT JOIN school_pupils p USING (census_year, pseudocode)
GROUP BY ALL
