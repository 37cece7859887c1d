"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# The operators' functions travel inside the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
