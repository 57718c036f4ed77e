"""Structured Streaming jobs that apply export files as they arrive."""
