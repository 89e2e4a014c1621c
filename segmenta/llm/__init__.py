"""Preparing text corpora for language-model training: scoring, filtering, de-duplication, mixing, tokenising.

Every module works on DataFrames of ``documents`` (``doc_id``, ``text``, ``source``), web
``pages`` or ``embeddings``. Functions that run in Python workers are shipped by value, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
