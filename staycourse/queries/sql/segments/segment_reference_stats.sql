SELECT code_module, week_no, count(*) AS learners, avg(activity) AS log_mean, stddev_samp(activity) AS log_std
FROM weekly_activity(modelling_frame)
WHERE code_presentation < (SELECT max(code_presentation) FROM modelling_frame)
GROUP BY ALL
