"""Staging, intermediate and mart models over the raw tables."""
