"""Trends: quantitation limits, fail rates and programme activity over time."""
