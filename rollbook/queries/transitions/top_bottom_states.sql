-- uses: state_transition_rates
SELECT 'top' AS side, row_number() OVER (ORDER BY tr_8_9_girls DESC NULLS LAST, state)::INTEGER AS rank,
       state, tr_8_9_girls
FROM state_transition_rates QUALIFY rank <= 5
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY tr_8_9_girls NULLS LAST, state)::INTEGER AS rank, state, tr_8_9_girls
FROM state_transition_rates QUALIFY rank <= 5
