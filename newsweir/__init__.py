"""Sentiment, keywords, entities and topics for news and forum feeds, on Apache Spark."""

__version__ = "0.1.0"
