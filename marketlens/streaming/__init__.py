"""Structured Streaming jobs that update scores and records with exactly-once semantics across restarts."""
