"""Structured Streaming jobs over message and record streams.

Every query keeps its own checkpoint folder, so a restart resumes after the
last committed micro-batch without losing or repeating rows.
"""
