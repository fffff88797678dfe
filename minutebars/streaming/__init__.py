"""Structured Streaming queries. Each resumes from its own checkpoint after a restart."""
