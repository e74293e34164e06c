SELECT * FROM performance_by_batch(holdout_outcomes)
