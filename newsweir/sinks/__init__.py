"""Idempotent writers: retrying a batch or rerunning a job never duplicates rows."""
