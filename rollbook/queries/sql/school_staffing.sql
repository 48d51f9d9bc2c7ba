-- uses: school_pupils, teacher_counts
-- Each school's pupils, teachers and their ratio per year.
SELECT census_year, pseudocode, pupils, teachers, if(teachers > 0, pupils / teachers, NULL) AS ptr
FROM school_pupils
FULL JOIN (
    SELECT census_year, pseudocode, max(total_tch)::INTEGER AS teachers
    FROM teacher_counts
    WHERE pseudocode IS NOT NULL
    GROUP BY ALL
) USING (census_year, pseudocode)
