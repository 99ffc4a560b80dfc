"""Taxi trip analytics on Spark: bronze ingestion, a silver star schema, and reporting."""

__version__ = "0.1.0"
