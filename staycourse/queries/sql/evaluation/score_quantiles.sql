WITH score_values AS (SELECT 0 AS part, risk_score AS value FROM $rows)
SELECT permille, quantile FROM quantiles(score_values)
