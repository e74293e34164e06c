SELECT (1000 - permille)::INT AS capacity_permille, quantile AS threshold,
       count(*) FILTER (risk_score >= quantile) AS n_flagged,
       coalesce(avg((risk_score >= quantile)::INT) FILTER (positive), 0) AS recall,
       coalesce(avg(positive::INT) FILTER (risk_score >= quantile), 0) AS flag_precision
FROM score_quantiles(holdout_outcomes)
RIGHT JOIN range(400, 951, 25) grid(permille) USING (permille)
LEFT JOIN holdout_outcomes ON true
GROUP BY 1, 2
