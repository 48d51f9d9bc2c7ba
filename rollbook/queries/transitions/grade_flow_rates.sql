-- uses: profile_rows, social_cells
WITH homes AS (
    SELECT DISTINCT ON (pseudocode) pseudocode, state FROM profile_rows ORDER BY census_year, state NULLS LAST
), repeaters AS (
    SELECT pseudocode, if(cell[-1] = 'b', 'Boys', 'Girls') AS gender,
           coalesce(TRY_CAST(cell[2:-3] AS INTEGER), 0) AS grade, repeaters
    FROM (FROM enroll_24 WHERE item_group = 5 AND item_id BETWEEN 1 AND 4)
    UNPIVOT INCLUDE NULLS (repeaters FOR cell IN (COLUMNS('^c(pp|\d+)_[bg]$')))
), grades AS (
    SELECT state, gender, grade, coalesce(sum(repeaters), 0)::BIGINT AS repeaters,
           sum(if(census_year = 2023, pupils, 0))::BIGINT AS pupils_23,
           sum(if(census_year = 2024, pupils, 0))::BIGINT AS pupils_24
    FROM (FROM social_cells UNION ALL BY NAME FROM repeaters) JOIN homes USING (pseudocode)
    WHERE state <> ''
    GROUP BY ALL
)
SELECT state, gender, low.grade, low.pupils_23 AS enr_23, high.pupils_24 - high.repeaters AS promoted,
       low.repeaters AS repeated, greatest(enr_23 - promoted - repeated, 0) AS dropped_out,
       greatest(promoted + repeated - enr_23, 0) AS net_inflow,
       if(enr_23 > 0, promoted / enr_23 * 100, NULL) AS promotion_pct,
       if(enr_23 > 0, repeated / enr_23 * 100, NULL) AS repetition_pct,
       if(enr_23 > 0, dropped_out / enr_23 * 100, NULL) AS dropout_pct
FROM grades low JOIN grades high USING (state, gender)
WHERE low.grade > 0 AND high.grade = low.grade + 1
