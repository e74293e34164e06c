-- The stability index of each batch against a table "baseline".
WITH cuts AS (SELECT list(quantile) AS cuts FROM score_quantiles(baseline) WHERE permille IN (FROM range(100, 1000, 100))),
expected AS (
    SELECT bin, greatest(avg((len([c FOR c IN cuts IF c <= risk_score]) = bin)::INT), 1e-6) AS e
    FROM baseline, cuts, range(10) bins(bin) GROUP BY ALL
), actual AS (
    SELECT code_presentation, bin, count(*) AS learners,
           greatest(avg((len([c FOR c IN cuts IF c <= risk_score]) = bin)::INT), 1e-6) AS a
    FROM $rows, cuts, range(10) bins(bin) GROUP BY ALL
)
SELECT code_presentation, learners, sum((a - e) * ln(a / e)) AS psi,
       CASE WHEN psi >= 0.25 THEN 'alert' WHEN psi >= 0.1 THEN 'warning' WHEN psi >= 0 THEN 'stable' END AS drift_level
FROM actual LEFT JOIN expected USING (bin)
GROUP BY 1, 2
