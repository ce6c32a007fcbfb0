"""Structured Streaming jobs over the message log and the archive.

An order-dependent job runs two kinds of query. Its *intake* (`job`) reads all available input, so
no older record is left unread, and splits it into time intervals called *steps*. Its *stages*
(`stage`) process the steps in order, aggregated to one row per key, and use Spark's state store to
carry state between steps.
"""

import sys

from pyspark import cloudpickle

# Pickle code by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
