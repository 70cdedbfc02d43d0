"""Incremental and Structured Streaming versions of the jobs."""
