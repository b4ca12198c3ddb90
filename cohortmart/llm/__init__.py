"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its code is pickled by value with each job, so
executors need its third-party dependencies but do not need the library itself installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
