WITH actual AS (SELECT * EXCLUDE (margin, risk_score), risk_score AS actual_risk FROM scored_frame),
changed AS (
    SELECT 'hand_in_all' AS scenario, * REPLACE (
        n_due_by_30 AS n_submitted_by_30,
        if(n_due_by_30 > 0 AND mean_score_by_30 IS NULL, 60, mean_score_by_30) AS mean_score_by_30) FROM actual
    UNION ALL
    SELECT 'more_activity', * REPLACE (
        clicks_wk3 + 50 AS clicks_wk3, clicks_wk4 + 50 AS clicks_wk4, active_days_0_29 + 4 AS active_days_0_29) FROM actual
    UNION ALL
    SELECT 'go_quiet', * REPLACE (0 AS clicks_wk3, 0 AS clicks_wk4) FROM actual
), consistent AS (SELECT * FROM reconciled(changed)),
rescored AS (SELECT * FROM scored(consistent))
SELECT learner_key, code_module, code_presentation, scenario, actual_risk, risk_score AS new_risk,
       risk_score >= 0.5932 AS new_flagged, segment AS new_segment
FROM segmented(rescored)
