"""Ingest, warehouse, search and analytics jobs for a web shop, built on PySpark."""

__version__ = "0.1.0"
