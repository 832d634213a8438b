"""Reports, data quality and table maintenance for a car dealer network, on PySpark."""

__version__ = "0.1.0"
