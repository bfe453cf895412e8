"""Market data analytics on Spark: compute candles, correlations and signals from ticks."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy routines with their tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
