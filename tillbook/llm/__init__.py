"""Text preprocessing for language model training: extraction, filtering, deduplication, redaction and packing.

Documents have the columns `doc_id` and `text`; pages have `page_id`, `url` and `html`. Operators read only those
columns, so additional columns may have any name. Null text is treated as empty, and empty input gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
