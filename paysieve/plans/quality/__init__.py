"""Data quality checks, diagnostics and monitoring."""
