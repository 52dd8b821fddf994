"""Operators that prepare a text corpus for training language models.

They take DataFrames with `doc_id` and `text` (some also `lang` or `source`) and ignore all other columns,
regardless of name. Null text is treated as empty, text is never truncated, and empty input produces
empty output. Each operator documents how it handles null and duplicate IDs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
