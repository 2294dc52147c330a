"""Market price bars on Spark: resampling, fractional differencing, empirical mode decomposition and premiums."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value with the tasks that call them, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
