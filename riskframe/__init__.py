"""Portfolio risk and volatility analytics over daily price tables, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few functions that run in Python workers by value, so executors need their
# dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
