"""Prepared tables, statistics and jobs for generating the quality-control report."""
