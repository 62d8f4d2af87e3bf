"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents and the names of its id and text columns. Unless documented
otherwise, they preserve all input rows and columns. An output column overwrites an input column
of the same name; no other column names can collide.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
