WITH judged AS (SELECT *, 0 AS part, risk_score >= 0.5932 AS flagged FROM scored_frame)
SELECT 'headline' AS section,
       unnest(['learners', 'non_completion', 'mean_risk', 'roc_auc', 'flag_rate', 'recall', 'flag_precision']) AS item,
       unnest([learners, non_completion_rate, mean_score, roc_auc, flag_rate, recall, flag_precision]) AS figure
FROM flag_quality(judged)
UNION ALL
(SELECT 'importance', feature, avg(abs(contribution)) FROM feature_contributions GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'course_effect', code_module, avg(contribution) FROM feature_contributions WHERE feature = 'code_module' GROUP BY 2
UNION ALL
SELECT 'segment_share', name, coalesce(avg((segment = name)::INT), 0)
FROM segment_assignment, (SELECT unnest(['Steady', 'Slipping', 'Late starter', 'Disengaged']) AS name)
GROUP BY 2
