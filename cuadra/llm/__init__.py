"""Operators that turn a corpus of documents into training data, and the jobs that apply them."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, which then need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
