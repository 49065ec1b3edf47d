"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

A corpus is a DataFrame with `doc_id` (long) and `text` columns. Throughout the package, null text
is treated as empty, invalid UTF-8 is treated as U+FFFD, long texts are processed in full, and empty
input produces empty output. Operators ignore columns they do not reference. Where such columns are
passed through, any that shares a name with an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
