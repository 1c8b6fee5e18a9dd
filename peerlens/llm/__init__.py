"""Text corpus preprocessing for language model training.

Each module defines one operator, a function from DataFrames to a DataFrame, and :mod:`.jobs` runs
them on a data directory. Nothing else in the library imports this package.

Unless documented otherwise, every operator follows these conventions:

- It selects only the columns it needs, so extra columns can't cause name collisions.
- Null text is treated as empty. Null ids are passed through like any other id.
- Each input row gets its own result, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
