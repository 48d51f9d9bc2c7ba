-- uses: district_standing
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY round(value, 6), state, district)::INTEGER AS rank,
       state, district, value
FROM district_standing UNPIVOT (value FOR metric IN (infra_score, girls_transition))
QUALIFY rank <= (count(*) OVER (PARTITION BY metric) + 9) // 10
