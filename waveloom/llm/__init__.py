"""Prepare text corpora for training language models: filter, deduplicate, redact, mix and tokenize them.

``README.md`` in this folder lists the operators. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
