"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Other columns never affect a
result. Columns added by an operator overwrite existing columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
