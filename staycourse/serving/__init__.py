"""Validation, scoring and ranking of the cohorts uploaded by coaches."""
