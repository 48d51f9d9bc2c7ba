-- uses: reload_policy_export, cohort_transitions
WITH keys AS (
    SELECT 'district_policy_indicators' AS export_name,
           [state, district, rural_urban_label, school_category::TEXT, school_type::TEXT, managment::TEXT] AS key
    FROM reload_policy_export
    UNION ALL
    SELECT 'cohort_transitions_state_district',
           [nullif(state, ''), nullif(district, ''), social_category, rural_urban_label]
    FROM cohort_transitions
    UNION ALL
    SELECT 'state_anemia_rates', [nullif(state, '')] FROM state_anemia
), checks AS (
    SELECT export_name, (count(key) = 0)::BIGINT AS no_rows, 0::BIGINT AS missing_columns,
           coalesce(sum(copies) FILTER (list_count(key) < len(key)), 0)::BIGINT AS null_keys,
           count(*) FILTER (copies > 1) AS repeated_keys
    FROM unnest(['district_policy_indicators', 'cohort_transitions_state_district', 'state_anemia_rates'])
        AS exports(export_name)
    LEFT JOIN (SELECT export_name, key, count(*) AS copies FROM keys GROUP BY ALL) USING (export_name)
    GROUP BY export_name
)
FROM checks UNPIVOT (violations FOR check_name IN (no_rows, missing_columns, null_keys, repeated_keys))
