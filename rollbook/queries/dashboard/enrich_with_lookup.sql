-- uses: district_policy_indicators
SELECT f.state, district, rural_urban_label, school_category, school_type, managment,
       school_count, total_enr_23, total_enr_24, child_anemia_rate_pct
FROM district_policy_indicators f LEFT JOIN state_anemia a ON upper(f.state) = upper(a.state)
