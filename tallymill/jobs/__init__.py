"""Batch entry points: each reads input paths and writes output paths."""
