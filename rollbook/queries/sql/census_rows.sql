-- The rows of all eight yearly tables, with null in the columns that a table lacks.
SELECT 'profile_23' AS table_name, * FROM profile_23
UNION ALL BY NAME SELECT 'facility_23' AS table_name, * FROM facility_23
UNION ALL BY NAME SELECT 'teacher_23' AS table_name, * FROM teacher_23
UNION ALL BY NAME SELECT 'enroll_23' AS table_name, * FROM enroll_23
UNION ALL BY NAME SELECT 'profile_24' AS table_name, * FROM profile_24
UNION ALL BY NAME SELECT 'facility_24' AS table_name, * FROM facility_24
UNION ALL BY NAME SELECT 'teacher_24' AS table_name, * FROM teacher_24
UNION ALL BY NAME SELECT 'enroll_24' AS table_name, * FROM enroll_24
