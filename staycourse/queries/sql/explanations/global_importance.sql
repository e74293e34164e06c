SELECT model_version, feature, count(*) AS n_records, avg(abs(effect)) AS mean_abs_effect,
       (row_number() OVER (PARTITION BY model_version ORDER BY mean_abs_effect DESC, feature))::INT AS importance_rank
FROM stored_effects
GROUP BY 1, 2
QUALIFY importance_rank <= 10
