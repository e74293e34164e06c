SELECT *, non_completion AS positive, coalesce(gender, 'Missing') AS group_name FROM score_history WHERE NOT is_holdout
