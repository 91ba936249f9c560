"""Structured Streaming jobs: failure metrics, landing and publishing."""
