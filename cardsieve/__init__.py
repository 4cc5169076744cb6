"""Cleaning, auditing and fraud analytics for card transactions on Apache Spark."""

__version__ = "0.1.0"
