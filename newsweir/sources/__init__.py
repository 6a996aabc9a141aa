"""Readers for the archive tables, message feeds and interchange file formats."""
