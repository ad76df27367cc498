"""Sketch-based aggregations and fitted models for precipitation readings and reservoir history."""
