"""Structured Streaming jobs over folders of arriving rank files."""
