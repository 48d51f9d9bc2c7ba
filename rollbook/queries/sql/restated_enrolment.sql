-- uses: enrolment_rows, valid_returns
-- The next year's enrolment rows after all returns.
FROM enrolment_rows ANTI JOIN valid_returns USING (pseudocode, item_group, item_id) WHERE census_year = 2024
UNION ALL BY NAME
SELECT 2024 AS census_year, * FROM valid_returns WHERE NOT withdrawn
