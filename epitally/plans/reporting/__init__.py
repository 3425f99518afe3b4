"""Daily job that registers, validates and reports on the landed tables."""
