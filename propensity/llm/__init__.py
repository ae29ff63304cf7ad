"""Text corpus preprocessing for language-model training.

Operators expect ``doc_id`` (bigint) and ``text`` (string) columns. Those that evaluate each text
independently return a column, so they can be used with any DataFrame and any output name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
