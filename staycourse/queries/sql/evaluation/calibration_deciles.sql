WITH edges AS (SELECT DISTINCT quantile FROM score_quantiles(holdout_outcomes) WHERE permille % 100 = 0),
banded AS (SELECT *, greatest(1, (SELECT count(*) FROM edges WHERE quantile < risk_score)) AS band FROM holdout_outcomes)
SELECT (row_number() OVER (ORDER BY band))::INT AS band_no, count(*) AS learners, avg(risk_score) AS predicted,
       avg(positive::INT) AS observed
FROM banded
GROUP BY band
