-- uses: sole_schools, school_cohorts
WITH poor AS (
    SELECT pseudocode, item_id, sum(boys + girls) AS poor_pupils
    FROM enrolment_rows
    WHERE census_year = 2023
    GROUP BY ALL
), banded AS (
    SELECT *, if(poor_pupils IS NULL, 0,
                 1 + 5 * (rank() OVER (peers ORDER BY poor_pupils / total_enr_23 NULLS LAST) - 1)
                     // count(poor_pupils) OVER peers)::INTEGER AS band
    FROM (SELECT *, unnest([13, 32]) AS item_id FROM sole_schools WHERE total_enr_23 > 0 AND state <> '')
    JOIN school_cohorts USING (pseudocode)
    LEFT JOIN poor USING (pseudocode, item_id)
    WINDOW peers AS (PARTITION BY state, item_id)
)
SELECT state, if(item_id = 13, 'BPL', 'EWS') AS pupil_group, band, count(*) AS schools,
       avg(infra_score) AS avg_infra_score,
       if(sum(total_tch) > 0, sum(total_enr_23) / sum(total_tch), NULL) AS ptr,
       if(sum(c8_girls_23) > 0, least(sum(c9_girls_24) / sum(c8_girls_23) * 100, 100), NULL) AS tr_8_9_girls
FROM banded
GROUP BY state, item_id, band
