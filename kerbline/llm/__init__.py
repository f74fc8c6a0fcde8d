"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator, and :mod:`kerbline.llm.jobs` applies them to the
tables in a data directory. Operators that add columns preserve the input columns, overwriting any
that share a name with an output column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from kerbline import errors

# Pickle task functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
