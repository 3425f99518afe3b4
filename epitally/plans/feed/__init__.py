"""Batch jobs that parse the feed and compute its five result tables."""
