"""Operators that prepare a text corpus for training language models.

``jobs`` contains the entry points; each sibling module implements one operator as DataFrame functions.
Unless documented otherwise, an operator treats null text as empty, returns one row per input row,
passes other columns through, and overwrites any that share a name with one of its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
