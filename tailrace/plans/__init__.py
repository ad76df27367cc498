"""Multi-step pipelines: model builds, data quality checks and scheduled refreshes."""
