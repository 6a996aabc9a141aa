"""Trained models: topics, entity tagging and sentiment."""
