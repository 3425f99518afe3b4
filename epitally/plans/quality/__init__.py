"""Data quality checks for malformed, missing, late, duplicate and inconsistent records."""
