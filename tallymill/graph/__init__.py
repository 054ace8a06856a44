"""Iterative algorithms over the full link graph."""
