-- uses: restated_enrolment, school_pupils
WITH limits AS (
    SELECT pseudocode, min(ptr_limit) AS ptr_limit
    FROM profile_24 JOIN code_book ON code_set = 'school_category' AND code = school_category
    GROUP BY pseudocode
), restated AS (
    SELECT pseudocode, sum(boys + girls)::BIGINT AS now
    FROM restated_enrolment
    WHERE item_group = 1 AND item_id BETWEEN 1 AND 4
    GROUP BY pseudocode
)
SELECT pseudocode, coalesce(now, 0) AS pupils, total_tch, ptr_limit, coalesce(now, 0) / total_tch AS ptr,
       coalesce(filed, 0) <= ptr_limit::BIGINT * total_tch AS new_breach
FROM limits
JOIN (SELECT pseudocode, max(total_tch) AS total_tch FROM teacher_24 GROUP BY pseudocode) USING (pseudocode)
LEFT JOIN restated USING (pseudocode)
LEFT JOIN (SELECT pseudocode, pupils AS filed FROM school_pupils WHERE census_year = 2024) USING (pseudocode)
WHERE total_tch > 0 AND coalesce(now, 0) > ptr_limit::BIGINT * total_tch
