"""Whole queries over a table folder, and end-to-end jobs with sinks."""
