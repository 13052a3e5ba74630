"""Jobs that turn a raw text corpus into training data for language models.

Nothing else in `orderlake` depends on this subpackage. Its task functions are pickled by value
with each job, so executors need its third-party libraries but not `orderlake` itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
