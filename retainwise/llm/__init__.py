"""Operators that prepare text corpora, embeddings and chats for model training.

Functions that run in Python workers travel there by value, so the workers need
NumPy, PyArrow and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
