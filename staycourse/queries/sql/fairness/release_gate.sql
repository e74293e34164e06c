SELECT attribute, gated_groups, recall_gap, p_value, if(gated_groups > 2, 'chi_square', 'recall_gap') AS gate_rule,
       coalesce(if(gated_groups > 2, p_value >= 0.05, recall_gap <= 0.05), false) AS passed,
       bool_and(passed) OVER () AS released
FROM fairness_attribute_summary
WHERE decision_rule = 'mitigated'
