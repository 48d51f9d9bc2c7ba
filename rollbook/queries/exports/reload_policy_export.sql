-- uses: district_policy_indicators
SELECT * REPLACE (nullif(state, '') AS state, nullif(district, '') AS district) FROM district_policy_indicators
