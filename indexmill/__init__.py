"""Load published price-index files into a validated warehouse and analyse them with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
