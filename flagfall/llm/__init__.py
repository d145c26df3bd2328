"""Text preprocessing for language model training: filtering, deduplication, redaction, mixing and sharding.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, they preserve
all input rows and columns and add their own, overwriting input columns of the same name. Null text is treated as an
empty string, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
