"""Structured Streaming forms of the feature, alert and lake jobs."""
