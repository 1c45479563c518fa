"""Structured Streaming jobs that keep the sample, reading, segment and window tables current as rows arrive."""
