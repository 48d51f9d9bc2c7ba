-- uses: district_transition_map
FROM district_transition_map
