"""Reusable DataFrame operators, independent of table storage locations."""
