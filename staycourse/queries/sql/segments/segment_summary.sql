SELECT segment, list_position(['Steady', 'Slipping', 'Late starter', 'Disengaged'], segment) AS segment_order,
       count(*) AS learners, count(*) / sum(count(*)) OVER () AS learner_share,
       avg(label_non_completion) AS non_completion_rate, avg(risk_score) AS mean_risk,
       avg((risk_score >= 0.5932)::INT) AS flag_rate, avg((risk_score >= 0.5932)::INT) FILTER (positive) AS recall,
       avg(submit_rate_by_30) AS mean_submit_rate, median(clicks_0_29) AS median_clicks,
       median(clicks_wk1) AS median_wk1, median(clicks_wk2) AS median_wk2,
       median(clicks_wk3) AS median_wk3, median(clicks_wk4) AS median_wk4
FROM segmented(scored_frame)
WHERE segment IS NOT NULL
GROUP BY segment
