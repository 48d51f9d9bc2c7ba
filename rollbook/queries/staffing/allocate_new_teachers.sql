-- uses: sole_schools
-- Every post that a school could get is listed with the ratio at which it would be given.
WITH schools AS (
    SELECT pseudocode, state, total_enr_23, total_tch,
           ((sum(total_tch) OVER (PARTITION BY state) + 19) // 20)::BIGINT AS budget
    FROM sole_schools
    WHERE total_enr_23 > 0 AND total_tch >= 0 AND state <> ''
), given AS (
    FROM (SELECT *, total_tch + unnest(range(budget)) AS staff FROM schools)
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY staff / total_enr_23, total_enr_23 DESC, pseudocode)
        <= budget
)
SELECT pseudocode, state, total_enr_23, total_tch, count(*) AS new_posts,
       total_enr_23 / (total_tch + count(*)) AS ptr_after
FROM given
GROUP BY pseudocode, state, total_enr_23, total_tch
