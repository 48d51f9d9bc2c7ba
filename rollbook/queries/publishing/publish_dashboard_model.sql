-- uses: exported_rows
SELECT state, district, rural_urban_label,
       ('0x' || sha256(to_json([state, district, rural_urban_label])::VARCHAR)[:13])::BIGINT AS place_id,
       (SELECT arg_min(child_anemia_rate_pct, a.state) FROM state_anemia a WHERE upper(a.state) = upper(f.state))
           AS child_anemia_rate_pct,
       count(*) FILTER (export_name LIKE 'district%') AS segment_rows,
       coalesce(sum(f.total_enr_23), 0)::BIGINT AS total_enr_23,
       count(*) FILTER (export_name LIKE 'cohort%') AS cohort_rows,
       coalesce(sum(f.enr_c8_girls_23), 0)::BIGINT AS enr_c8_girls_23
FROM exported_rows f
GROUP BY state, district, rural_urban_label
