-- uses: social_rows
-- One row per social row, grade and gender.
SELECT census_year, pseudocode, social_category,
       coalesce(TRY_CAST(cell[2:-3] AS INTEGER), 0) AS grade, if(cell[-1] = 'b', 'Boys', 'Girls') AS gender, pupils
FROM social_rows UNPIVOT (pupils FOR cell IN (COLUMNS('^c(pp|\d+)_[bg]$')))
