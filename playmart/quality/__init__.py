"""Data quality checks and audits for the source feeds."""
