WITH batched AS (SELECT *, code_presentation AS part, risk_score >= 0.5932 AS flagged FROM $rows)
SELECT part AS code_presentation, learners, non_completion_rate, mean_score,
       mean_score - non_completion_rate AS calibration_gap, flag_rate, recall, flag_precision, roc_auc
FROM flag_quality(batched)
