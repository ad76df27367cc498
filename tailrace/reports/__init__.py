"""Datasets for the report site: page queries, filter options and extracts."""
