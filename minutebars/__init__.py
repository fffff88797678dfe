"""PySpark jobs that load stock-market feeds into a one-minute bar warehouse and report on it."""

__version__ = "0.1.0"
