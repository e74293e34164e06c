WITH cut AS (SELECT quantile FROM score_quantiles(training_scores) WHERE permille = 750),
judged AS (SELECT *, 0 AS part, coalesce(risk_score >= (FROM cut), false) AS flagged FROM holdout_outcomes),
gains AS (SELECT (recall - lag(recall, 1, 0) OVER (ORDER BY threshold DESC)) * flag_precision AS gain FROM roc_pr_points)
SELECT (FROM cut) AS threshold,
       count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
       count(*) FILTER (NOT flagged AND positive) AS fn, count(*) FILTER (NOT flagged AND NOT positive) AS tn,
       coalesce(avg(flagged::INT), 0) AS flag_rate, tp / greatest(tp + fn, 1) AS recall,
       tp / greatest(tp + fp, 1) AS flag_precision, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (tp + tn) / greatest(count(*), 1) AS accuracy, avg((risk_score - positive::INT) ^ 2) AS brier,
       (SELECT roc_auc FROM flag_quality(judged)) AS roc_auc, (SELECT sum(gain) FROM gains) AS average_precision
FROM judged
