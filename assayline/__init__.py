"""Turn laboratory instrument reports and PDF forms into typed tables with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
