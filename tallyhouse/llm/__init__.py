"""Text corpus preprocessing for language model training.

The operators take a table of documents with an integer `doc_id` and a `text` column. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship code with tasks, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
