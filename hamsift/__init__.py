"""Classify short text messages as ham or spam with PySpark."""

__version__ = "0.1.0"
