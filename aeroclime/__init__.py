"""Build airport weather tables from surface station reports with Apache Spark."""

__version__ = "0.1.0"
