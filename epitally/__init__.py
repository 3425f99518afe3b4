"""Batch and streaming analytics on Spark for daily feeds of epidemic counts per country."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value so the package does not need to be installed on
# executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
