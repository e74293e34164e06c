SELECT DISTINCT risk_score AS threshold,
       count(*) FILTER (positive) OVER falling AS tp, count(*) FILTER (NOT positive) OVER falling AS fp,
       tp / nullif(count(*) FILTER (positive) OVER (), 0) AS recall,
       fp / nullif(count(*) FILTER (NOT positive) OVER (), 0) AS false_positive_rate,
       tp / (tp + fp) AS flag_precision
FROM holdout_outcomes
WINDOW falling AS (ORDER BY risk_score DESC)
