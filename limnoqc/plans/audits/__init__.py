"""Audits of data quality issues in the source tables and of what passes the screening rules."""
