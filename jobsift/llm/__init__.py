"""Operators that prepare a text corpus for training language models.

The rest of the library doesn't depend on this package. Unless documented otherwise, an operator takes a DataFrame
with `doc_id` and `text`, treats null text as an empty string, and accepts extra columns of any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
