"""Structured Streaming jobs that keep features, state and metrics up to date."""
