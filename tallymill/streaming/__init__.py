"""Streaming entry points that incrementally update stored results as files arrive."""
