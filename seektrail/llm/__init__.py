"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless otherwise noted:

- null text is treated as empty, and text is never truncated;
- each row is a separate document, even if its ``doc_id`` is null or duplicated;
- other columns are ignored or passed through unchanged, regardless of their names;
- an empty corpus produces an empty result with the usual schema.

Intermediate results are materialised under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
