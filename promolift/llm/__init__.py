"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. Spark handles partitioning and shuffling; where Python is
needed, tasks process blocks of bounded size with NumPy and Arrow. ``queries`` applies each operator to the
stored tables. Nothing else in the library depends on this package.

All document operators follow these conventions:

- They require an integer id column and a text column, whose names are configurable.
- They preserve all input rows and columns. An input column with the same name as an output column is overwritten.
- Ids may be duplicated or null. "Earlier" means a smaller id, with nulls last.
- Rows with the same id and the same text get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
