"""Structured Streaming jobs. Each run processes the data added since the last run, then stops."""
