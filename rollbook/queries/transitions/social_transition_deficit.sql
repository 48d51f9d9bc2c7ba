-- uses: social_transition_wide, national_transition_rates
SELECT *, national_tr_8_9_girls - tr_8_9_girls AS deficit_points
FROM (
    SELECT social_category, tr_8_9_girls, (SELECT tr_8_9_girls FROM national_transition_rates) AS national_tr_8_9_girls
    FROM social_transition_wide
)
