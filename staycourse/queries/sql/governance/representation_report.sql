SELECT attribute, coalesce(level, 'Missing') AS group_name, count(*) AS registrations,
       count(*) FILTER (in_population = 1) AS population_n,
       avg(in_population) AS retained_to_day_30,
       avg(label_withdrew_after_30) FILTER (in_population = 1) AS withdrew_after_30_rate,
       avg(label_non_completion) FILTER (in_population = 1) AS non_completion_rate,
       avg(no_vle_activity) FILTER (in_population = 1) AS no_vle_activity_rate,
       avg((mean_score_by_30 IS NULL)::INT) FILTER (in_population = 1) AS no_early_score_rate,
       registrations / sum(registrations) OVER (PARTITION BY attribute) AS share_of_registrations,
       population_n / nullif(sum(population_n) OVER (PARTITION BY attribute), 0) AS share_of_population
FROM integrate_registrations
UNPIVOT INCLUDE NULLS (level FOR attribute IN (imd_band, disability, gender, age_band, highest_education))
WHERE label_conflict = 0
GROUP BY 1, 2
