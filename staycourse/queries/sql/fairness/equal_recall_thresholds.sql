WITH positive_scores AS (SELECT group_name AS part, risk_score AS value FROM $rows WHERE positive),
tried AS (
    SELECT group_name, 1000 - permille AS target, quantile AS threshold, count(*) AS learners,
           count(*) FILTER (positive) AS positives, count(*) FILTER (risk_score >= quantile) AS flagged
    FROM quantiles(positive_scores) JOIN $rows ON part = group_name
    WHERE permille BETWEEN 200 AND 800 AND positive IS NOT NULL
    GROUP BY ALL
), best AS (
    SELECT target, sum(flagged) / sum(learners) AS overall_flag_rate
    FROM tried GROUP BY target ORDER BY abs(4 * sum(flagged) - sum(learners)), target LIMIT 1
)
SELECT group_name, positives, threshold, target / 1000 AS target_recall, overall_flag_rate
FROM tried JOIN best USING (target)
