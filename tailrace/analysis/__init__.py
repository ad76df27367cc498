"""Exact analyses of seasons, episodes and totals that the report pages do not cover."""
