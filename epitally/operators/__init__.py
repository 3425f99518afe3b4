"""Reusable DataFrame transformations designed for data with skewed keys."""
