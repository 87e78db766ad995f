"""Classify Chinese and mixed-script text with PySpark."""

__version__ = "0.1.0"
