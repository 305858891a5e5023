"""Text corpus preprocessing for language model training.

The operators take documents with the columns `doc_id` and `text`. Unless documented
otherwise:

- every input row is returned with the operator's output columns added, replacing input columns of
  the same name; all other columns pass through;
- null text is treated as an empty string, and text is never truncated;
- duplicate rows each get a result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
