"""Structured Streaming versions of the funnel report and profile jobs."""
