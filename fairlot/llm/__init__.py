"""Training corpus preparation for language models: filtering, deduplication, mixing, search and tokenization.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import fairlot

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(fairlot)
