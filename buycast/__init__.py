"""Purchase prediction on large customer tables, built on PySpark."""

__version__ = "0.1.0"
