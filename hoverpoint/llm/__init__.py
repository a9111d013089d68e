"""Operators that turn raw web documents into language-model training data."""

import sys

from pyspark import cloudpickle

# task code travels with the job, so executors need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
