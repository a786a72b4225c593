"""I/O for input tables, shared scratch space, job outputs and incremental batch tables."""
