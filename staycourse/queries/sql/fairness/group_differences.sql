-- Differences between the "gated" rows of group_rates. The p-value integrates the chi density by Simpson's rule.
WITH margins AS (
    SELECT *, count(*) OVER peers AS k, positives * sum(caught) OVER peers / sum(positives) OVER peers AS expected
    FROM $rows WHERE gated WINDOW peers AS (PARTITION BY part, decision_rule, attribute)
), compared AS (
    SELECT part, decision_rule, attribute, k, max(recall) - min(recall) AS recall_gap,
           max(selection_rate) - min(selection_rate) AS parity_difference,
           greatest(recall_gap, max(false_positive_rate) - min(false_positive_rate)) AS odds_difference,
           min(selection_rate) / nullif(max(selection_rate), 0) AS impact_ratio,
           sum(greatest(abs(caught - expected) - if(k = 2, 0.5, 0), 0) ^ 2
               * (1 / nullif(expected, 0) + 1 / nullif(positives - expected, 0))) AS chi_square
    FROM margins WHERE k >= 2 GROUP BY 1, 2, 3, 4
), tails AS (
    SELECT part, decision_rule, attribute,
           round(sum(CASE WHEN step = 0 THEN 1 WHEN step % 2 = 1 THEN 4 ELSE 2 END * 0.01 / 3
                     * pow(sqrt(chi_square) + step / 100, k - 2) * exp(-pow(sqrt(chi_square) + step / 100, 2) / 2)
                     / pow(2, (k - 3) / 2) / gamma((k - 1) / 2)), 6) AS p_value
    FROM compared, range(2000) steps(step) GROUP BY ALL
)
SELECT * EXCLUDE (k) FROM (
    SELECT part, decision_rule, attribute, sum(learners)::BIGINT AS learners, (count(*) FILTER (gated))::INT AS gated_groups,
           coalesce(list(group_name ORDER BY group_name) FILTER (NOT gated), []) AS excluded_groups
    FROM $rows GROUP BY ALL
)
LEFT JOIN compared USING (part, decision_rule, attribute)
LEFT JOIN tails USING (part, decision_rule, attribute)
