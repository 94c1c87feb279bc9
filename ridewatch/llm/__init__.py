"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them
to a folder of tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
