"""Spark jobs for page titles, the links between pages, and visitor logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
