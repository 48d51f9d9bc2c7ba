WITH filled AS (
    SELECT 'profile_23' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM profile_23
    UNION ALL BY NAME
    SELECT 'facility_23' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM facility_23
    UNION ALL BY NAME
    SELECT 'teacher_23' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM teacher_23
    UNION ALL BY NAME
    SELECT 'enroll_23' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM enroll_23
    UNION ALL BY NAME
    SELECT 'profile_24' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM profile_24
    UNION ALL BY NAME
    SELECT 'facility_24' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM facility_24
    UNION ALL BY NAME
    SELECT 'teacher_24' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM teacher_24
    UNION ALL BY NAME
    SELECT 'enroll_24' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM enroll_24
)
SELECT table_name, column_name, true AS present, row_count, row_count - known AS null_count
FROM filled UNPIVOT (known FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
WHERE column_name NOT IN ('remarks', 'drinking_water_available')
UNION ALL
SELECT 'teacher_24', 'female', false, count(*), NULL FROM teacher_24
