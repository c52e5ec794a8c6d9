"""Spark jobs for a construction set catalog, its market data, supplier feed and demo recordings."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
