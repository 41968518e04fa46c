"""Structured Streaming versions of the realtime feed jobs."""
