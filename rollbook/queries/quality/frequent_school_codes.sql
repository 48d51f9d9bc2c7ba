SELECT table_name, pseudocode, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS table_rows
FROM (
    SELECT 'enroll_23' AS table_name, pseudocode FROM enroll_23
    UNION ALL SELECT 'enroll_24', pseudocode FROM enroll_24
    UNION ALL SELECT 'enroll_returns', pseudocode FROM enroll_returns
)
WHERE pseudocode IS NOT NULL
GROUP BY table_name, pseudocode
QUALIFY estimated_rows * 100 >= table_rows
