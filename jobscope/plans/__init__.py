"""Runnable jobs: each reads a dataset folder, runs one query end to end and returns its result."""
