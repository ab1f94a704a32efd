"""Preprocess text corpora for language model training.

Operators read the ``doc_id`` and ``text`` columns and return separate DataFrames, so other input
columns never cause name collisions. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
