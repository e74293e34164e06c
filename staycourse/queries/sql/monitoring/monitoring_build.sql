WITH baseline AS (SELECT * FROM scored_frame WHERE code_presentation = (SELECT min(code_presentation) FROM scored_frame)),
stability AS (SELECT code_presentation, psi FROM stability_by_batch(scored_frame)),
drift AS (SELECT DISTINCT code_presentation, share_drifted FROM feature_drift),
fired AS (
    SELECT alert_scope, rule_name, severity FROM fired_alerts(scored_frame)
    UNION ALL SELECT code_presentation, 'input_drift', 'medium' FROM drift WHERE share_drifted >= 0.3
), scopes AS (
    SELECT alert_scope AS code_presentation, list(rule_name ORDER BY rule_name) AS rules,
           if(bool_or(severity = 'high'), 'alert', 'warning') AS worst
    FROM fired GROUP BY 1
)
SELECT code_presentation, learners, roc_auc, flag_rate, recall, psi, share_drifted, coalesce(rules, []) AS alerts,
       coalesce(worst, 'ok') AS status, (SELECT coalesce(min(worst), 'ok') FROM scopes) AS overall_status
FROM performance_by_batch(scored_frame)
JOIN stability USING (code_presentation) JOIN drift USING (code_presentation) LEFT JOIN scopes USING (code_presentation)
