-- Figures of rows with "risk_score", "positive" and "flagged" within each "part"; the AUC comes from mean ranks.
SELECT part, count(*) AS learners, avg(positive::INT) AS non_completion_rate, avg(risk_score) AS mean_score,
       count(*) FILTER (flagged) / count(*) AS flag_rate,
       coalesce(avg(flagged::INT) FILTER (positive), 0) AS recall,
       coalesce(avg(positive::INT) FILTER (flagged), 0) AS flag_precision,
       (avg(mean_rank) FILTER (positive) - (count(*) FILTER (positive) + 1) / 2)
           / nullif(count(*) FILTER (NOT positive), 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM $rows WINDOW rising AS (PARTITION BY part ORDER BY risk_score)
)
GROUP BY part
