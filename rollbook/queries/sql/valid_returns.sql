-- Each enrolment key's valid return, with its boys and girls.
SELECT DISTINCT ON (pseudocode, item_group, item_id) *,
       coalesce(list_sum([cpp_b, c1_b, c2_b, c3_b, c4_b, c5_b, c6_b,
                          c7_b, c8_b, c9_b, c10_b, c11_b, c12_b]), 0) AS boys,
       coalesce(list_sum([cpp_g, c1_g, c2_g, c3_g, c4_g, c5_g, c6_g,
                          c7_g, c8_g, c9_g, c10_g, c11_g, c12_g]), 0) AS girls
FROM enroll_returns
ORDER BY filed_at DESC, return_id DESC
