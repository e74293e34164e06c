-- Alerts on scored rows with outcomes, given a table "stability" of their batches.
WITH figures AS (SELECT * FROM performance_by_batch($rows) JOIN stability USING (code_presentation)),
groups AS (
    SELECT code_presentation AS scope, attribute, recall_gap, p_value, p_value < 0.05 AS serious
    FROM fairness_by_batch($rows) WHERE decision_rule = 'mitigated'
    UNION ALL
    SELECT 'running_total', attribute, recall_gap, p_value, true
    FROM fairness_to_date($rows) WHERE through_presentation = (SELECT max(code_presentation) FROM $rows)
)
SELECT code_presentation AS alert_scope, 'auc_floor' AS rule_name, 'high' AS severity, roc_auc AS figure
FROM figures WHERE roc_auc < 0.7
UNION ALL SELECT code_presentation, 'recall_drop', 'medium', recall FROM figures
          WHERE recall < (SELECT avg((risk_score >= 0.5932)::INT) FROM $rows WHERE positive) - 0.05
UNION ALL SELECT code_presentation, 'flag_rate_band', 'medium', flag_rate FROM figures
          WHERE flag_rate < 0.15 OR flag_rate > 0.35
UNION ALL SELECT code_presentation, 'score_psi', if(psi >= 0.25, 'high', 'low'), psi FROM figures WHERE psi >= 0.1
UNION ALL SELECT scope, attribute || '_gap', if(serious, 'high', 'low'), recall_gap FROM groups WHERE recall_gap > 0.05
UNION ALL SELECT scope, 'imd_band_test', 'high', p_value FROM groups WHERE attribute = 'imd_band' AND p_value < 0.05
