"""Idempotent ingestion, maintenance and analysis of seismic event catalogs on Apache Spark."""

__version__ = "0.1.0"
