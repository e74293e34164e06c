"""Ranking and classification metrics for learner risk scores."""
