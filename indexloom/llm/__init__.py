"""Operators that turn a table of documents into training data for a language model.

They read `doc_id` and `text` (and `lang`, `source` or `url` where documented), ignore all other
columns, and return one row for each input row. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
