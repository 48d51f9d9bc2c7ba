-- uses: district_policy_indicators
SELECT *, total_enr_23 / nullif(total_tch_23, 0) AS national_ptr
FROM (
    SELECT coalesce(sum(school_count), 0)::BIGINT AS total_schools,
           coalesce(sum(total_enr_23), 0)::BIGINT AS total_enr_23,
           coalesce(sum(total_enr_24), 0)::BIGINT AS total_enr_24,
           coalesce(sum(total_tch_23), 0)::BIGINT AS total_tch_23
    FROM district_policy_indicators
)
