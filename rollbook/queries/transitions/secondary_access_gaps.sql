-- uses: school_cohorts
SELECT *, pupils_must_move / nullif(secondary_schools, 0) AS movers_per_secondary,
       least(c9_enr_24 / c8_enr_23 * 100, 100) AS transition_rate
FROM (
    SELECT state, district, block, sum(c.c8_enr_23)::BIGINT AS c8_enr_23, sum(c.c9_enr_24)::BIGINT AS c9_enr_24,
           count(*) FILTER (c.c9_enr_24 > 0) AS secondary_schools,
           coalesce(sum(c.c8_enr_23) FILTER (c.c9_enr_24 <= 0), 0)::BIGINT AS pupils_must_move
    FROM (SELECT DISTINCT pseudocode, state, district, block FROM profile_23) JOIN school_cohorts c USING (pseudocode)
    WHERE state <> '' AND district <> '' AND block <> ''
    GROUP BY state, district, block
)
WHERE c8_enr_23 > 0
