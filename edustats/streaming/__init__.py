"""Structured Streaming jobs over enrolment submissions as they arrive."""
