-- uses: census_rows
SELECT table_name, verdict, count(*) AS row_count
FROM (
    SELECT table_name,
           CASE WHEN pseudocode IS NULL THEN 'null_key'
                WHEN table_name LIKE 'enroll%' AND (item_group IS NULL OR item_id IS NULL) THEN 'null_key'
                WHEN NOT bool_or(table_name LIKE 'profile%') OVER (PARTITION BY table_name[-2:], pseudocode)
                    THEN 'unknown_school'
                WHEN table_name LIKE 'profile%' AND '' IN (coalesce(state, ''), coalesce(district, '')) THEN 'no_place'
                WHEN lowest_count < 0 THEN 'negative_count'
                WHEN classrooms_in_good_condition > total_class_rooms OR male > total_tch OR female > total_tch
                    THEN 'part_exceeds_total'
                ELSE 'clean' END AS verdict
    FROM (
        SELECT *, least(*COLUMNS('^(c(pp|\d+)_[bg]|total_.*|male|female|classrooms_.*|smart_.*)$')) AS lowest_count
        FROM census_rows
    )
)
GROUP BY table_name, verdict
