"""Analyses of the span logs emitted by model builds."""
