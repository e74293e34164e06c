SELECT part, decision_rule, attribute, group_name, count(*) AS learners, count(*) FILTER (positive) AS positives,
       count(*) FILTER (flagged) / count(*) AS selection_rate,
       count(*) FILTER (flagged AND positive) AS caught, caught / greatest(positives, 1) AS recall,
       count(*) FILTER (flagged AND NOT positive) / greatest(learners - positives, 1) AS false_positive_rate,
       caught / greatest(count(*) FILTER (flagged), 1) AS flag_precision
FROM $rows
GROUP BY 1, 2, 3, 4
