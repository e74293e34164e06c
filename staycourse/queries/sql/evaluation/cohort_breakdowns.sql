SELECT breakdown, coalesce(level, 'Missing') AS group_name, count(*) AS learners,
       if(learners < 10, NULL, avg(positive::INT)) AS non_completion_rate,
       if(learners < 10, NULL, avg(withdrew::INT)) AS withdrawal_rate,
       if(learners < 10, NULL, avg(risk_score)) AS mean_risk,
       if(learners < 10, NULL, avg((risk_score >= 0.5932)::INT)) AS flag_rate,
       learners < 10 AS suppressed
FROM (SELECT *, code_module || ' ' || code_presentation AS course_run, 'all' AS overall FROM holdout_outcomes)
UNPIVOT INCLUDE NULLS (level FOR breakdown IN (course_run, imd_band, highest_education, overall))
GROUP BY 1, 2
