-- uses: anemia_vs_transition
SELECT count(*) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (SELECT child_anemia_rate_pct AS x, tr_8_9_girls AS y FROM anemia_vs_transition)
WHERE NOT isnan(x) AND NOT isnan(y)
