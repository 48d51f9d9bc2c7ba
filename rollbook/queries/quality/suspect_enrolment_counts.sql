-- uses: enrolment_rows
WITH sized AS (
    SELECT *, list_reverse_sort([coalesce(size, 0) FOR size IN sizes])[2] AS next_largest
    FROM (SELECT *, list_value(*COLUMNS('^c(pp|\d+)_[bg]$')) AS sizes FROM enrolment_rows)
), usual AS (
    SELECT if(sized.census_year = 2023, 2024, 2023) AS census_year, pseudocode, item_group, item_id,
           max(list_max(sizes)) AS other_year
    FROM sized
    GROUP BY ALL
)
SELECT census_year, pseudocode, item_group, item_id, coalesce(TRY_CAST(cell[2:-3] AS INTEGER), 0) AS grade,
       if(cell[-1] = 'b', 'Boys', 'Girls') AS gender, pupils, next_largest, other_year
FROM (FROM sized UNPIVOT (pupils FOR cell IN (COLUMNS('^c(pp|\d+)_[bg]$'))))
LEFT JOIN usual USING (census_year, pseudocode, item_group, item_id)
WHERE pupils >= 20 AND (next_largest > 0 OR other_year > 0)
  AND pupils > 5 * next_largest::BIGINT AND pupils > 5 * coalesce(other_year, 0)::BIGINT
