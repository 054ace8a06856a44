"""Analyses of the visitor log."""
