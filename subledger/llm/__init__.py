"""Cleaning, judging, mixing and formatting text for language-model training; nothing else in the library imports this.

Functions of this package that run in Python workers are sent there by value, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
