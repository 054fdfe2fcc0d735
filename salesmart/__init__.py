"""Retail sales analytics on Spark: from file ingestion to profit reports."""

__version__ = "0.1.0"
