"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is treated
as empty, texts are processed in full regardless of length, empty input produces empty output, and
extra columns are ignored regardless of their names. Each operator's docstring describes how it
handles null ids, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
