"""Text preparation for language-model training: extraction, deduplication, scanning, scoring, filtering and mixing.

Operators select only the columns they need and return their own output columns, so extra input columns never affect
a result, regardless of their names. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, pandas and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
