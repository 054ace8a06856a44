"""Analyses of the words in page titles."""
