SELECT 'census' AS found_in, p.state, count(DISTINCT pseudocode) AS schools
FROM profile_23 p ANTI JOIN state_anemia a ON upper(p.state) = upper(a.state)
GROUP BY p.state
UNION ALL
SELECT 'survey', a.state, 0 FROM state_anemia a ANTI JOIN profile_23 p ON upper(p.state) = upper(a.state)
