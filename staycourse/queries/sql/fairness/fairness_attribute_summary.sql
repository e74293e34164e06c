SELECT * EXCLUDE (part, learners) FROM group_differences(holdout_group_rates)
