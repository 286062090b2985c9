"""Text corpus preparation for language model training.

Nothing else in the library imports this subpackage. Its task code is pickled by value with each
job, so executors need the third-party packages of the ``llm`` extra but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
