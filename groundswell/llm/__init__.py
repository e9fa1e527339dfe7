"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless its docstring
says otherwise, null text is treated as empty, text is never truncated, empty input gives an empty
result, and extra columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
