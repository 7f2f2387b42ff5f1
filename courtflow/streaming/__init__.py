"""Structured Streaming jobs over the car-gate message topic."""
