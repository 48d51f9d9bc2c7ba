-- uses: school_master, school_cohorts
SELECT *, if(c8_enr_23 > 0, least(c9_enr_24 / c8_enr_23 * 100, 100), NULL) AS retention_rate
FROM (
    SELECT coalesce(label, 'Unknown') AS management, has_library, has_smart_tv, count(*) AS schools,
           sum(c8_enr_23)::BIGINT AS c8_enr_23, sum(c9_enr_24)::BIGINT AS c9_enr_24
    FROM school_master
    JOIN school_cohorts USING (pseudocode)
    LEFT JOIN code_book ON code_set = 'managment' AND code = managment
    GROUP BY ALL
)
