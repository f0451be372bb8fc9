"""Structured Streaming jobs: observations, day contexts, chart, feature store and requests."""
