WITH variants AS (
    SELECT 'as_is' AS part, * FROM modelling_frame
    UNION ALL
    SELECT 'no_assessments', * REPLACE (0 AS n_due_by_30, 0 AS n_submitted_by_30, 0 AS n_banked_by_30,
                                        NULL AS submit_rate_by_30, NULL AS mean_score_by_30)
    FROM modelling_frame
), judged AS (SELECT *, label_non_completion = 1 AS positive, risk_score >= 0.5932 AS flagged FROM scored(variants))
SELECT part AS scenario, learners, flag_rate, recall, flag_precision, roc_auc FROM flag_quality(judged)
