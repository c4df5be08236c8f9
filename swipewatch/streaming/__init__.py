"""Structured Streaming jobs and their input feeds."""
