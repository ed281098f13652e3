"""Operators for preprocessing LLM training corpora. Nothing else in the library depends on them.

All operators take their input column names as arguments. Other columns are passed through or ignored, and
an output column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Ship the small amount of Python code with each task so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
