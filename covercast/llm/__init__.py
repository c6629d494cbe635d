"""Operators that turn a table of documents into training data for language models.

They read the ``doc_id`` and ``text`` columns. Other columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
