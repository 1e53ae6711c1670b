"""Operators that prepare text for training language models.

Functions that run inside tasks are sent to executors by value, so the library needs
to be installed only where a job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
