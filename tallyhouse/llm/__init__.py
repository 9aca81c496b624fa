"""Prepare text for language model training: filtering, deduplication, mixing and tokenized output.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. No other package imports this one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
