"""Jobs that write tables. Each can be interrupted at any point and safely rerun.

A job's `out` directory holds one subdirectory per table, so several jobs can share it.
"""
