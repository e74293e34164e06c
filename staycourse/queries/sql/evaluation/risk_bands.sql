SELECT band_no, lower_edge::DOUBLE AS lower_edge, count(positive) AS learners, avg(positive::INT) AS non_completion_rate,
       learners / greatest(sum(learners) OVER (), 1) AS learner_share, band_no >= 4 AS flagged
FROM (VALUES (1, 0, 0.2), (2, 0.2, 0.4), (3, 0.4, 0.5932), (4, 0.5932, 0.8), (5, 0.8, 2)) b(band_no, lower_edge, upper_edge)
LEFT JOIN holdout_outcomes ON risk_score >= lower_edge AND risk_score < upper_edge
GROUP BY band_no, lower_edge
