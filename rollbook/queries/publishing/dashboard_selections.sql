-- uses: exported_rows
WITH kept AS (
    SELECT 'nation' AS selection, * REPLACE (NULL AS state, NULL AS district) FROM exported_rows
    UNION ALL
    SELECT 'urban_primary', * REPLACE (NULL AS district) FROM exported_rows
    WHERE rural_urban_label = 'Urban' AND (export_name LIKE 'cohort%' OR school_category IN (1, 2))
    UNION ALL
    SELECT 'rural_sc_st', * FROM exported_rows
    WHERE rural_urban_label = 'Rural' AND (export_name LIKE 'district%' OR social_category IN ('SC', 'ST'))
)
SELECT selection, state, district,
       coalesce(sum(f.school_count), 0)::BIGINT AS school_count,
       coalesce(sum(f.enr_c8_girls_23), 0)::BIGINT AS enr_c8_girls_23,
       coalesce(sum(total_enr_23) / nullif(sum(total_tch_23), 0), 0) AS ptr,
       coalesce(sum(schools_with_electricity) / nullif(sum(f.school_count), 0) * 100, 0) AS pct_schools_electricity,
       coalesce(sum(schools_with_girls_toilet) / nullif(sum(f.school_count), 0) * 100, 0) AS pct_schools_girls_toilet,
       coalesce((sum(total_enr_24) - sum(total_enr_23)) / nullif(sum(total_enr_23), 0) * 100, 0) AS enrolment_growth,
       coalesce(sum(avg_infra_score_23 * f.school_count) / nullif(sum(f.school_count), 0), 0) AS weighted_infra_score,
       coalesce(sum(enr_c9_girls_24) / nullif(sum(f.enr_c8_girls_23), 0) * 100, 0) AS girls_transition_8_9,
       coalesce(sum(enr_c11_girls_24) / nullif(sum(enr_c10_girls_23), 0) * 100, 0) AS girls_transition_10_11
FROM kept f
GROUP BY selection, state, district
