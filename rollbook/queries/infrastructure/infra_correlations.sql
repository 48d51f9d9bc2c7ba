-- uses: district_standing
WITH points AS (
    SELECT 'total_enr_23' AS outcome, infra_score AS x, total_enr_23 AS y FROM district_standing
    UNION ALL
    SELECT 'girls_transition_rate', infra_score, girls_transition FROM district_standing
)
SELECT outcome, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r
FROM unnest(['total_enr_23', 'girls_transition_rate']) outcomes(outcome)
LEFT JOIN (FROM points WHERE x IS NOT NULL AND y IS NOT NULL) USING (outcome)
GROUP BY outcome
