-- uses: district_policy_indicators, cohort_transitions
SELECT 'district_policy_indicators' AS export_name, count(*) AS row_count, 29 AS column_count,
       coalesce(sum(total_enr_23), 0)::BIGINT AS control_23, coalesce(sum(total_enr_24), 0)::BIGINT AS control_24
FROM district_policy_indicators
UNION ALL
SELECT 'cohort_transitions_state_district', count(*), 16,
       coalesce(sum(enr_c8_girls_23), 0)::BIGINT, coalesce(sum(enr_c9_girls_24), 0)::BIGINT
FROM cohort_transitions
UNION ALL
SELECT 'state_anemia_rates', count(*), 2, NULL, NULL FROM state_anemia
