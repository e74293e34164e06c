"""Learner segmentation by engagement pattern in the first four weeks of a course."""
