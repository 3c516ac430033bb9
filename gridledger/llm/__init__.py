"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing and packing.

Functions that run in Python workers are shipped with their tasks, so executors need the
libraries they import but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
