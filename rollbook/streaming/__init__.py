"""Structured Streaming jobs that incrementally update tables as census files and returns arrive.

The streams use no watermarks because late rows must never be dropped. State grows with the number of
schools and returns in a census, so use a separate folder for each collection period.
"""
