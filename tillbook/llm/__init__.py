"""Prepare web text as training data for language models.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, or of pages with
``url`` and ``html``. Operators that add columns overwrite existing columns of the same name and
pass all others through. An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
