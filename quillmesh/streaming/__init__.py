"""Structured Streaming jobs. Each can restart from a checkpoint stored alongside its output."""
