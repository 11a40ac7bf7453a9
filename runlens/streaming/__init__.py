"""Structured Streaming jobs over the job-event bus."""
