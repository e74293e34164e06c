WITH fitting AS (SELECT * REPLACE (challenger_score AS risk_score) FROM training_scores WHERE challenger_score IS NOT NULL),
cut AS (SELECT quantile FROM score_quantiles(fitting) WHERE permille = 750),
known AS (SELECT * FROM holdout_outcomes WHERE challenger_score IS NOT NULL),
so_far AS (SELECT * FROM known JOIN (SELECT DISTINCT code_presentation AS part FROM known) ON code_presentation <= part),
champion AS (SELECT part, positive, risk_score, risk_score >= 0.5932 AS flagged FROM so_far),
rival AS (SELECT part, positive, challenger_score AS risk_score, challenger_score >= (FROM cut) AS flagged FROM so_far),
mitigated AS (
    SELECT so_far.*, 'mitigated' AS decision_rule, challenger_score >= coalesce(threshold, (FROM cut)) AS flagged
    FROM equal_recall_thresholds(fitting) RIGHT JOIN so_far ON group_name = coalesce(gender, 'Missing')
), members AS (SELECT * FROM per_attribute(mitigated)),
rates AS (SELECT *, positives >= 100 AS gated FROM group_rates(members)),
gates AS (
    SELECT part, bool_and(coalesce(if(gated_groups > 2, p_value >= 0.05, recall_gap <= 0.05), false)) AS gate_pass
    FROM group_differences(rates) GROUP BY part
)
SELECT part AS code_presentation, a.roc_auc AS champion_auc, b.roc_auc AS challenger_auc,
       a.recall AS champion_recall, b.recall AS challenger_recall, gate_pass,
       if(a.roc_auc - b.roc_auc > 0.01, ['auc'], []) || if(a.recall - b.recall > 0.02, ['recall'], [])
           || if(gate_pass, [], ['fairness']) AS reasons,
       NOT list_has_any(reasons, ['auc', 'recall']) AS registered, len(reasons) = 0 AS eligible
FROM gates JOIN (FROM flag_quality(champion)) a USING (part) JOIN (FROM flag_quality(rival)) b USING (part)
