-- uses: profile_rows, school_pupils
WITH disadvantaged AS (
    SELECT census_year, state, district, if(item_id = 13, 'BPL', 'EWS') AS pupil_group,
           sum(e.boys)::BIGINT AS boys, sum(e.girls)::BIGINT AS girls, sum(e.boys + e.girls)::BIGINT AS pupils
    FROM enrolment_rows e JOIN profile_rows USING (census_year, pseudocode)
    WHERE item_id IN (13, 32)
    GROUP BY ALL
), everyone AS (
    SELECT census_year, state, district, sum(pupils)::BIGINT AS pupils
    FROM school_pupils JOIN profile_rows USING (census_year, pseudocode)
    GROUP BY ALL
)
SELECT d.*, coalesce(e.pupils, 0) AS all_pupils, if(all_pupils > 0, d.pupils / all_pupils * 100, NULL) AS share_pct
FROM disadvantaged d
LEFT JOIN everyone e
       ON d.census_year = e.census_year
      AND d.state IS NOT DISTINCT FROM e.state AND d.district IS NOT DISTINCT FROM e.district
