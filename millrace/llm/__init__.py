"""Prepare text for training language models: extract, scan, filter, deduplicate, mix and shard it.

Each module provides one DataFrame operator, and ``queries`` applies them to a directory of tables.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
