"""Operators that prepare text corpora for training language models.

Functions of this package that run inside tasks travel to the executors by
value, so the executors need the libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
