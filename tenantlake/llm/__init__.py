"""Operators that turn a table of documents into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need numpy, pyarrow and the other third-party packages, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
