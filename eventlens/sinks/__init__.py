"""Sinks: text lines, console previews, user lifecycle writers and result
tables."""
