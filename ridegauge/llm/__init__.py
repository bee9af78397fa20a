"""Operators that turn raw pages and documents into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, they preserve all input
rows and columns, and an added column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
