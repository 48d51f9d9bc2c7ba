-- uses: cohort_transitions
WITH rates AS (
    SELECT '8_9_boys' AS step, transition_rate_8_9_boys AS rate, enr_c8_boys_23 AS earlier, enr_c9_boys_24 AS later
    FROM cohort_transitions
    UNION ALL
    SELECT '8_9_girls', transition_rate_8_9_girls, enr_c8_girls_23, enr_c9_girls_24 FROM cohort_transitions
    UNION ALL
    SELECT '10_11_boys', transition_rate_10_11_boys, enr_c10_boys_23, enr_c11_boys_24 FROM cohort_transitions
    UNION ALL
    SELECT '10_11_girls', transition_rate_10_11_girls, enr_c10_girls_23, enr_c11_girls_24 FROM cohort_transitions
)
SELECT 'transition_rate_' || steps.step AS rate_name, count(rate) AS checked,
       count(rates.step) - count(rate) AS undefined, count(*) FILTER (rate < 0 OR rate > 100) AS violations,
       count(*) FILTER (earlier > 0 AND later > earlier) AS capped,
       count(*) FILTER (earlier > 0 AND later IS NULL) AS vanished
FROM unnest(['8_9_boys', '8_9_girls', '10_11_boys', '10_11_girls']) steps(step)
LEFT JOIN rates ON steps.step = rates.step
GROUP BY steps.step
