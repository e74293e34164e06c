-- What the streaming fairness monitor holds once the whole history has arrived.
SELECT attribute, group_name, learners, positives, caught AS flagged_positives, recall, recall_gap,
       coalesce(recall_gap > 0.05, false) AS breach
FROM holdout_group_rates JOIN fairness_attribute_summary USING (decision_rule, attribute)
WHERE decision_rule = 'mitigated' AND attribute != 'imd_band'
