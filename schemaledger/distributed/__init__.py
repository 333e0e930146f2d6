"""Skew-tolerant joins, window functions and graph algorithms.

A single warehouse, staging table or service login can account for a third of all rows, so nothing
in the library assumes that all rows for a key fit in one task.
"""
