"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
