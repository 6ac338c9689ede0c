"""Structured Streaming jobs. Each checkpoints its progress and resumes after a restart."""
