"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need NumPy and PyArrow but do not need this library installed.
"""

from pyspark import cloudpickle

import weektally

cloudpickle.register_pickle_by_value(weektally)
