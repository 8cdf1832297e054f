"""Preparing text corpora for language-model training, as Spark jobs.

The jobs read a table of documents (``doc_id``, ``text`` and more columns) and
find its languages, copies, near copies, licences, toxic and low-quality texts,
mix sources to target weights, and turn texts into token ids.

Functions of this package travel to the Python workers by value, so executors
need NumPy, Arrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
