"""Fault injection for testing data quality rules, and repairs that correct values instead of dropping rows."""
