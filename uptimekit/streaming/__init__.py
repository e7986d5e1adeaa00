"""Continuous versions of the uptime jobs on Structured Streaming."""
