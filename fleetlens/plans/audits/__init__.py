"""Data quality audits for registry and message issues that distort the reports."""
