"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing, packing.

Operators take DataFrames of documents (``doc_id, text``) or web pages (``url``, ``html``) and handle
edge cases consistently: null text is treated as empty, null ids rank below all others, and empty input
produces empty output. Each operator documents whether extra columns are passed through or ignored.
An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
