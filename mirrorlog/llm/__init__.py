"""Prepare text corpora for training language models: filter, deduplicate, protect, format, encode and shard.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with the same `doc_id` and `text` are one document and get the same result, and null is a valid id;
- other columns are passed through, but an output column replaces any column of the same name (case-insensitive);
- empty input produces empty output with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
