-- uses: district_grades
WITH RECURSIVE ratios AS (
    SELECT state, district, gender, low.grade AS from_grade, high.grade AS to_grade,
           CASE WHEN high.grade = 1 THEN 1
                WHEN low.pupils_23 > 0 THEN high.pupils_24 / low.pupils_23 ELSE 0 END AS ratio
    FROM district_grades low JOIN district_grades high USING (state, district, gender)
    WHERE high.grade >= 1 AND low.grade = greatest(high.grade - 1, 1)
), years AS (
    SELECT state, district, gender, grade, 2024 AS census_year, pupils_24::DOUBLE AS pupils
    FROM district_grades
    WHERE state <> '' AND district <> ''
    UNION ALL
    SELECT state, district, gender, to_grade, census_year + 1, pupils * ratio
    FROM years JOIN ratios USING (state, district, gender)
    WHERE from_grade = grade AND census_year < 2029
)
FROM years WHERE census_year > 2024
