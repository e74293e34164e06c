SELECT * FROM equal_recall_thresholds(training_scores)
