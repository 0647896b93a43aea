"""Structured Streaming jobs that update tables incrementally as raw files arrive."""
