-- uses: school_staffing
SELECT state, district,
       row_number() OVER (PARTITION BY state, district ORDER BY ptr DESC NULLS FIRST, pupils DESC, pseudocode)::INTEGER
           AS rank,
       pseudocode, pupils AS total_enr_23, teachers AS total_tch_23, ptr
FROM (SELECT DISTINCT pseudocode, state, district FROM profile_23) JOIN school_staffing USING (pseudocode)
WHERE census_year = 2023 AND state <> '' AND district <> '' AND pupils > 0 AND teachers IS NOT NULL
QUALIFY rank <= 10
