-- uses: district_infra
SELECT row_number() OVER (ORDER BY round(avg_infra_score_23, 6) NULLS LAST, state, district)::INTEGER AS rank, *
FROM district_infra
QUALIFY rank <= 5
