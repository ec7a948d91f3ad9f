"""Enrich tables and train random forests on them, entirely in Spark."""

__version__ = "0.1.0"
