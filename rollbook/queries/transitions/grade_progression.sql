-- uses: district_grades
WITH grades AS (
    SELECT state, gender, grade, sum(pupils_23)::BIGINT AS pupils_23, sum(pupils_24)::BIGINT AS pupils_24
    FROM district_grades
    WHERE state <> ''
    GROUP BY ALL
), steps AS (
    SELECT state, gender, low.grade AS from_grade, low.pupils_23 AS enr_23, high.pupils_24 AS enr_24,
           if(enr_23 > 0, enr_24 / enr_23 * 100, NULL) AS progression_pct
    FROM grades low JOIN grades high USING (state, gender)
    WHERE high.grade = low.grade + 1
)
SELECT *,
       progression_pct IS NOT NULL
           AND row_number() OVER (PARTITION BY state, gender ORDER BY progression_pct NULLS LAST, from_grade) = 1
           AS is_bottleneck
FROM steps
