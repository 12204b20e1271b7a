"""Coppice: tabular classification on Spark, from raw files to a released and served model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors need NumPy and
# PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
