"""Structured Streaming jobs: running and per-day word counts, recommendations
kept current, and request answering."""
