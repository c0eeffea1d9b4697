"""Corpus preparation for language model training: cleaning, deduplication, scoring, mixing and encoding.

Operators take DataFrames, document the columns they read and ignore all others. A *word* is a sequence of
characters other than ASCII whitespace, and null text is treated as empty. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
