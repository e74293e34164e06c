SELECT *, non_completion AS positive FROM score_history WHERE is_holdout AND non_completion IS NOT NULL
