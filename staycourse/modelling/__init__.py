"""Data splitting and model training, scoring and versioning."""
