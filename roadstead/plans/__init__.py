"""Batch jobs: each reads from paths, composes operators and writes to paths."""
