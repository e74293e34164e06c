SELECT attribute, group_name, non_completion, bin_no::INT AS bin_no, count(*) AS learners
FROM per_attribute(holdout_outcomes)
ASOF JOIN (SELECT bin_no, bin_no / 1000 AS edge FROM range(1000) bins(bin_no)) ON risk_score >= edge
GROUP BY ALL
