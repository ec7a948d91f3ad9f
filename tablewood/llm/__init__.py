"""Operators that turn a raw text corpus into training data for language models.

Nothing else in Tablewood imports this package. Some of its operators run NumPy and Arrow code
inside tasks. That code is pickled by value with each job, so executors need the third-party
libraries but do not need Tablewood installed.
"""

from pyspark import cloudpickle

import tablewood

cloudpickle.register_pickle_by_value(tablewood)
