-- uses: cohort_transitions
WITH districts AS (
    SELECT state, district, coalesce(sum(COLUMNS('^enr_.*')), 0) AS '\0'
    FROM cohort_transitions
    WHERE rural_urban_label = 'Rural' AND state <> '' AND district <> ''
    GROUP BY ALL
), rated AS (
    SELECT state, district,
           if(enr_c8_boys_23 > 0, least(enr_c9_boys_24 / enr_c8_boys_23 * 100, 100), NULL) AS tr_8_9_boys,
           least(enr_c9_girls_24 / enr_c8_girls_23 * 100, 100) AS tr_8_9_girls
    FROM districts
    WHERE enr_c8_girls_23 > 0
)
SELECT row_number() OVER (ORDER BY tr_8_9_girls, state, district)::INTEGER AS rank, *,
       tr_8_9_boys - tr_8_9_girls AS gap_points
FROM rated
QUALIFY rank <= (count(*) OVER () + 9) // 10
