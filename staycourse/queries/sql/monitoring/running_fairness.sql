SELECT * FROM fairness_to_date(holdout_outcomes)
