"""Spark jobs to ingest, validate, model and report on precipitation and hydropower reservoir data."""

__version__ = "0.1.0"
