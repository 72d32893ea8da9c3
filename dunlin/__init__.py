"""Staging, quality checks and analytics for debt-collection operations on Apache Spark."""

__version__ = "0.1.0"
