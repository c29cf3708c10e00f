"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames with a text column; ``queries``
applies them to whole tables. Nothing else in the package imports this one.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Python workers get these modules' functions with the job, so they need
# NumPy, pandas and the like, but not this package.
register_pickle_by_value(sys.modules[__name__])
