"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies them to
a folder of tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with the job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
