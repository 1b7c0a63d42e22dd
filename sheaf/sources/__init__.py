"""Readers that turn sheets, file trees, saved responses and archives into DataFrames, and sinks."""
