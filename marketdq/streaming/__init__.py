"""Structured Streaming jobs: bronze ticks, silver bars and CSV drops."""
