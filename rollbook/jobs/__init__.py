"""Batch jobs that write tables. Each job writes only its own tables under the given output folder.

All jobs are safe to rerun after an interruption at any point.
"""
