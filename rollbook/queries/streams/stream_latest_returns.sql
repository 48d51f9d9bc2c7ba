-- uses: valid_returns
SELECT pseudocode, item_group, item_id, return_id, filed_at, withdrawn,
       if(withdrawn, NULL, boys)::BIGINT AS enr_boys, if(withdrawn, NULL, girls)::BIGINT AS enr_girls, filings
FROM valid_returns
JOIN (
    SELECT pseudocode, item_group, item_id, count(DISTINCT return_id) AS filings FROM enroll_returns GROUP BY ALL
) USING (pseudocode, item_group, item_id)
