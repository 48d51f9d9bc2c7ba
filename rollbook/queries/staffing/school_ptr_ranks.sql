-- uses: sole_schools
SELECT pseudocode, state, district, total_enr_23 / total_tch AS ptr,
       sum(total_enr_23) OVER own_district / sum(total_tch) OVER own_district AS district_ptr,
       rank() OVER (PARTITION BY state ORDER BY ptr) AS state_rank,
       rank() OVER (ORDER BY ptr) AS national_rank,
       cume_dist() OVER (ORDER BY ptr) * 100 AS national_percentile
FROM sole_schools
WHERE total_enr_23 > 0 AND total_tch > 0
WINDOW own_district AS (PARTITION BY state, district)
