"""Structured Streaming jobs that keep the lake and live tables current."""
