"""Structured Streaming jobs: the batch jobs' results maintained continuously as rows arrive."""
