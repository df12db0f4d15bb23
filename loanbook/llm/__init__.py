"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry the operators' Python code with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
