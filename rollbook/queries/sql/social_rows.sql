-- uses: enrolment_rows
-- The rows that together count each pupil once, with null counts as 0.
SELECT census_year, pseudocode, ['General', 'SC', 'ST', 'OBC'][item_id] AS social_category, boys, girls,
       coalesce(COLUMNS('^c(pp|\d+)_[bg]$'), 0)::BIGINT AS '\0'
FROM enrolment_rows
WHERE pseudocode IS NOT NULL AND item_group = 1 AND item_id BETWEEN 1 AND 4
