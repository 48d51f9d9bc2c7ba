-- uses: district_policy_indicators, cohort_transitions
SELECT *, coalesce(total_enr_23 / nullif(total_tch_23, 0), 0) AS ptr,
       coalesce(schools_with_girls_toilet / nullif(school_count, 0) * 100, 0) AS pct_schools_girls_toilet,
       coalesce(enr_c9_girls_24 / nullif(enr_c8_girls_23, 0) * 100, 0) AS girls_transition_8_9
FROM (
    SELECT state, district, rural_urban_label,
           coalesce(sum(COLUMNS(
               '^(school_count|total_(enr|tch)_23|schools_with_girls_toilet|enr_c[89]_girls_..)$'
           )), 0)::BIGINT AS '\0'
    FROM (FROM district_policy_indicators UNION ALL BY NAME FROM cohort_transitions)
    GROUP BY ALL
)
