"""Data quality checks and trusted metrics for peer-to-peer payments, on Apache Spark."""
