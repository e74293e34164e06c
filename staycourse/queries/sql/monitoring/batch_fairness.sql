SELECT * FROM fairness_by_batch(holdout_outcomes)
