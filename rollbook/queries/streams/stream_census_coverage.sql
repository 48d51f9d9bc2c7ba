-- uses: social_rows
SELECT state, district, count(*) AS schools, count(*) FILTER (facility) AS with_facility,
       count(*) FILTER (teacher) AS with_teacher, count(*) FILTER (enrolment) AS with_enrolment,
       count(*) FILTER (facility AND teacher AND enrolment) AS complete, complete / schools * 100 AS pct_complete
FROM (
    SELECT DISTINCT pseudocode, state, district,
           pseudocode IN (SELECT pseudocode FROM facility_24) AS facility,
           pseudocode IN (SELECT pseudocode FROM teacher_24) AS teacher,
           pseudocode IN (SELECT pseudocode FROM social_rows WHERE census_year = 2024) AS enrolment
    FROM profile_24
    WHERE pseudocode IS NOT NULL
)
GROUP BY state, district
