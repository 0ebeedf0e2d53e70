"""Batch and streaming analytics for the clickstream of a lodging site, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so its code ships with each task and executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
