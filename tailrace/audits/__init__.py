"""Data quality audits that detect gaps and inconsistencies in the stored data."""
