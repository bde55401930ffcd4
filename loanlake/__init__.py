"""Spark jobs for ingestion, controls and reporting in a loan data warehouse."""

__version__ = "0.1.0"
