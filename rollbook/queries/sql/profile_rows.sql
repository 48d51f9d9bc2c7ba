-- Both years' profile rows with their area.
SELECT *, CASE rural_urban WHEN 1 THEN 'Rural' WHEN 2 THEN 'Urban' ELSE 'Unknown' END AS rural_urban_label
FROM (SELECT 2023 AS census_year, * FROM profile_23 UNION ALL BY NAME SELECT 2024 AS census_year, * FROM profile_24)
