"""End-to-end jobs, each with one entry point."""
