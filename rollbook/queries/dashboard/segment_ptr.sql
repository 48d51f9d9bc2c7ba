-- uses: district_policy_indicators
SELECT state, district, rural_urban_label, school_category, school_type, managment, total_enr_23, total_tch_23,
       CASE WHEN total_tch_23 <> 0 THEN total_enr_23 / total_tch_23 WHEN total_enr_23 = 0 THEN 0 END AS ptr_calculated
FROM district_policy_indicators
