SELECT 2023 AS census_year, pseudocode, coalesce(total_tch, 0)::BIGINT AS total_tch,
       coalesce(female, 0)::BIGINT AS female_tch, false AS derived
FROM teacher_23
UNION ALL
SELECT 2024, pseudocode, coalesce(total_tch, 0), coalesce(total_tch, 0)::BIGINT - coalesce(male, 0), true
FROM teacher_24
