"""Metrics for charts and dashboards, computed from the current version of each report."""
