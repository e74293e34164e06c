WITH frame AS (SELECT *, code_presentation < max(code_presentation) OVER () AS training FROM modelling_frame),
raw AS (
    SELECT *, median(value) FILTER (training) OVER same AS middle,
           bool_or(value IS NULL) FILTER (training) OVER same AS has_nulls
    FROM numeric_inputs(frame) WINDOW same AS (PARTITION BY feature) QUALIFY middle IS NOT NULL
), imputed AS (
    SELECT * REPLACE (coalesce(value, middle) AS value) FROM raw
    UNION ALL
    SELECT * REPLACE ('missingindicator_' || feature AS feature, (value IS NULL)::INT AS value) FROM raw WHERE has_nulls
), moments AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS spread FROM imputed WHERE training GROUP BY feature)
SELECT learner_key, code_module, code_presentation, feature, (value - mean) / if(spread = 0, 1, spread) AS feature_value
FROM imputed JOIN moments USING (feature)
UNION ALL
SELECT learner_key, code_module, code_presentation, 'code_module_' || seen, (code_module = seen)::INT
FROM frame, (SELECT DISTINCT code_module AS seen FROM frame WHERE training)
