"""Operators that turn a document corpus into training data for language models.

Spark handles partitioning and shuffling; within each task, texts are processed in blocks with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
