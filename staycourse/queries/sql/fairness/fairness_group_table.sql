SELECT * EXCLUDE (part, caught) FROM holdout_group_rates
