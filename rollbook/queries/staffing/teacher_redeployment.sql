-- uses: sole_schools
WITH needs AS (
    SELECT pseudocode, state, district, ceil(total_enr_23 / ptr_limit)::BIGINT - total_tch AS shortfall,
           total_tch / total_enr_23 AS staffing
    FROM sole_schools JOIN code_book ON code_set = 'school_category' AND code = school_category
    WHERE total_enr_23 > 0 AND total_tch >= 0 AND ptr_limit > 0 AND state <> '' AND district <> ''
), queues AS (
    SELECT *,
           least(sum(greatest(shortfall, 0)) OVER own_district,
                 sum(greatest(-shortfall, 0)) OVER own_district) AS moves,
           sum(abs(shortfall)) OVER own_side - abs(shortfall) AS ahead
    FROM needs
    WHERE shortfall <> 0
    WINDOW own_district AS (PARTITION BY state, district),
           own_side AS (PARTITION BY state, district, sign(shortfall) ORDER BY sign(shortfall) * staffing, pseudocode)
)
SELECT pseudocode, state, district, shortfall, moves::BIGINT AS district_moves,
       (sign(shortfall) * least(abs(shortfall), greatest(moves - ahead, 0)))::BIGINT AS teacher_change
FROM queues
