"""Structured Streaming jobs.

Each job takes a `progress` directory for its checkpoint and returns its running query. Given a
trigger interval `every`, such as "20 seconds", it runs indefinitely; otherwise it processes the
data available at startup and stops. A job restarted with the same directory resumes from its
checkpoint.
"""
