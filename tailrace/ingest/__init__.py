"""Ingestion jobs that load landed API responses into the raw tables."""
