"""Data sources and sinks: input tables, the warehouse, CSV and HTTP."""
