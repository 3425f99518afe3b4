"""Batch jobs.

Each job is a function that takes DataFrames, plus output folders if it writes files. A companion
``(spark, data_dir)`` entry point runs it on the input tables in a data folder and writes any output
to a new run folder. Where possible, a ``.sql`` file defines the expected result.
"""
