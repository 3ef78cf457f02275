"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with the columns ``doc_id`` (an integer) and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
