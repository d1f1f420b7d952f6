"""Text-corpus operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent whole, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
