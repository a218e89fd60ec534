"""Structured Streaming jobs that keep the daily first-seen counts and the package file counts current."""
