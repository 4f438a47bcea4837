"""Restartable Structured Streaming jobs, each with one directory for outputs and checkpoints."""
