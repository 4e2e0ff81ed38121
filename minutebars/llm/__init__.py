"""Operators for preparing text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the
# executors need the libraries it uses but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
