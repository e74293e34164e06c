WITH baseline AS (SELECT * FROM training_scores), later AS (SELECT * FROM score_history WHERE is_holdout)
SELECT * FROM stability_by_batch(later)
