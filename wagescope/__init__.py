"""Cleaning, profiling and modelling of job postings on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value so they ship with tasks and executors need only NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
