WITH ranked AS (SELECT positive, row_number() OVER (ORDER BY risk_score DESC, score_id) AS place FROM holdout_outcomes),
lists AS (
    SELECT capacity_percent, capacity_percent * everybody AS hundredths,
           hundredths // 100 + (hundredths % 100 > 50 OR hundredths % 200 = 150)::INT AS n_flagged
    FROM range(5, 61) grid(capacity_percent), (SELECT count(*) AS everybody FROM ranked)
)
SELECT capacity_percent::INT AS capacity_percent, n_flagged, count(*) FILTER (positive AND place <= n_flagged) AS tp,
       tp / nullif(count(*) FILTER (positive), 0) AS recall, tp / nullif(n_flagged, 0) AS flag_precision
FROM lists LEFT JOIN ranked ON true
GROUP BY 1, 2
