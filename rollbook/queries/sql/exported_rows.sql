-- uses: district_policy_indicators, cohort_transitions
-- The rows of both fact exports as they are read back, with null in the columns that a fact lacks.
SELECT * REPLACE (nullif(state, '') AS state, nullif(district, '') AS district)
FROM (SELECT 'district_policy_indicators' AS export_name, * FROM district_policy_indicators
      UNION ALL BY NAME
      SELECT 'cohort_transitions_state_district' AS export_name, * FROM cohort_transitions)
