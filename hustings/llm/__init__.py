"""Operators that turn a web corpus into training data for language models.

``jobs`` applies them to a data directory. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import hustings

# Serialize the library's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(hustings)
