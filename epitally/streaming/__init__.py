"""Structured Streaming jobs.

Each module builds a ``jobs.Job`` from input streams and output locations. Jobs can run once or
continuously. Functions that take ``(spark, data_dir)`` run a job over the stored input tables until
all available data is processed, then return the published output.
"""
