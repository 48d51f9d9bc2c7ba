-- uses: state_transition_rates
SELECT r.state, a.state AS survey_state, tr_8_9_boys, tr_8_9_girls, tr_10_11_boys, tr_10_11_girls,
       child_anemia_rate_pct
FROM state_transition_rates r JOIN state_anemia a ON upper(r.state) = upper(a.state)
