"""Readers for fleet tables and trace files, and crash-safe table writers."""
