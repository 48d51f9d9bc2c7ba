-- uses: district_policy_indicators, cohort_transitions, ptr_compliance
WITH summed AS (
    SELECT state, district, grouping(state, district) AS level,
           coalesce(sum(COLUMNS('^(total_|enr_c|school_count$|schools)')), 0) AS '\0',
           sum(avg_infra_score_23 * f.school_count) AS points
    FROM (FROM district_policy_indicators UNION ALL BY NAME FROM cohort_transitions
          UNION ALL BY NAME FROM ptr_compliance) f
    GROUP BY ROLLUP (state, district)
), figures AS (
    FROM (
        SELECT state, district, level,
               if(total_tch_23 > 0, total_enr_23 / total_tch_23, NULL) AS ptr,
               if(school_count > 0, schools_with_electricity / school_count * 100, NULL) AS pct_schools_electricity,
               if(school_count > 0, schools_with_girls_toilet / school_count * 100, NULL) AS pct_schools_girls_toilet,
               if(total_enr_23 > 0, (total_enr_24 - total_enr_23) / total_enr_23 * 100, NULL) AS enrolment_growth,
               if(school_count > 0, points / school_count, NULL) AS weighted_infra_score,
               if(enr_c8_girls_23 > 0, enr_c9_girls_24 / enr_c8_girls_23 * 100, NULL) AS girls_transition_8_9,
               if(enr_c10_girls_23 > 0, enr_c11_girls_24 / enr_c10_girls_23 * 100, NULL) AS girls_transition_10_11,
               schools_violating / nullif(schools - schools_without_teachers, 0) * 100 AS pct_violating
        FROM summed
    ) UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(* EXCLUDE (state, district, level))))
)
SELECT own.state, own.district, own.indicator, own.value, states.value AS state_value, nation.value AS national_value,
       if(own.value IS NULL, NULL, rank() OVER (
           PARTITION BY own.state, own.indicator
           ORDER BY round(if(own.indicator IN ('ptr', 'pct_violating'), own.value, -own.value), 6) NULLS LAST
       ))::INTEGER AS state_rank
FROM figures own
JOIN figures states ON states.level = 1 AND states.state = own.state AND states.indicator = own.indicator
JOIN figures nation ON nation.level = 3 AND nation.indicator = own.indicator
WHERE own.level = 0 AND own.state <> '' AND own.district <> ''
