"""Operators that turn a raw corpus into training data for language models.

Each operator reads only the specified columns and returns the id plus its own output columns, so
extra input columns never cause name collisions. ``queries`` applies them to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
