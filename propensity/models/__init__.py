"""Response model training, comparison and selection."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks run by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
