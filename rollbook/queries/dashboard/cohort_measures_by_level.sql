-- uses: cohort_transitions
SELECT ['district', 'state', 'nation'][1 + grouping(state) + grouping(district)] AS place_level,
       grouping(rural_urban_label) = 0 AS by_area, grouping(social_category) = 0 AS by_social,
       state, district, rural_urban_label, social_category,
       coalesce(sum(f.enr_c8_girls_23), 0)::BIGINT AS enr_c8_girls_23,
       coalesce(sum(f.enr_c10_girls_23), 0)::BIGINT AS enr_c10_girls_23,
       coalesce(sum(enr_c9_girls_24) / nullif(sum(f.enr_c8_girls_23), 0) * 100, 0) AS girls_transition_8_9,
       coalesce(sum(enr_c11_girls_24) / nullif(sum(f.enr_c10_girls_23), 0) * 100, 0) AS girls_transition_10_11
FROM cohort_transitions f
GROUP BY ROLLUP (state, district), CUBE (rural_urban_label, social_category)
HAVING count(*) > 0
