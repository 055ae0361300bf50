"""Tables for the executive report, the health dashboard and product analysis."""
