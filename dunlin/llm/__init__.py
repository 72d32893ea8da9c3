"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise, null texts are treated
as empty, rows with a null `doc_id` are dropped, and extra columns are ignored regardless of their names.
"""

from pyspark import cloudpickle

import dunlin

# Serialize the library's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(dunlin)
