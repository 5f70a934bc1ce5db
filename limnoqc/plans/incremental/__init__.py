"""Incrementally load exports and deliveries into tables without reprocessing existing data."""
