SELECT model_version, inputs.code_module AS code_module, count(*) AS n_records, avg(effect) AS mean_effect
FROM stored_effects
WHERE feature = 'code_module'
GROUP BY 1, 2
