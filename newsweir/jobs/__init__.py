"""Batch jobs that read input data and write files or tables."""
