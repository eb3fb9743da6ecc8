"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this subpackage. Its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
