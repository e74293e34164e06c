-- The two rules of mitigation_comparison that use plain thresholds.
WITH decided AS (
    SELECT mitigation, positive, coalesce(gender, 'Missing') AS gender_group,
           risk_score >= coalesce(if(mitigation = 'none', NULL, threshold), (SELECT threshold FROM classification_metrics))
               AS flagged
    FROM holdout_outcomes LEFT JOIN equal_opportunity_thresholds ON group_name = coalesce(gender, 'Missing'),
         (VALUES ('none'), ('equal_opportunity')) rules(mitigation)
), recalls AS (
    SELECT mitigation, avg(flagged::INT) AS recall FROM decided WHERE positive
    GROUP BY mitigation, gender_group HAVING count(*) >= 100
)
SELECT mitigation, avg(flagged::INT) AS flag_rate, avg(flagged::INT) FILTER (positive) AS recall,
       avg(positive::INT) FILTER (flagged) AS flag_precision,
       (SELECT if(count(*) >= 2, max(recall) - min(recall), NULL) FROM recalls r WHERE r.mitigation = d.mitigation)
           AS gender_recall_gap,
       mitigation != 'none' AS uses_gender
FROM decided d
GROUP BY mitigation
