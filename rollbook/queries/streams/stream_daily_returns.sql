SELECT (filed_at AT TIME ZONE 'UTC')::DATE AS filing_day, state, count(*) AS filings,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (received_at > filed_at + INTERVAL 24 HOURS) AS late_filings
FROM (SELECT DISTINCT * FROM enroll_returns)
LEFT JOIN (SELECT pseudocode, min(state) AS state FROM profile_24 GROUP BY pseudocode) USING (pseudocode)
GROUP BY filing_day, state
