"""Operators that turn a raw text corpus into training data for language models.

All operators read one id column and one text column, and handle edge cases the same way: null text
is treated as empty, ids may be null or duplicated, other columns may have any name, and empty input
produces empty output. The ``drop_`` functions return whole rows; the others return one row per
input row.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
