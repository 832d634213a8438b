"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a ``text`` column. Null text is always treated
as empty. Each operator's docstring describes how it handles null or duplicate ids. Operators that
return the input columns pass extra columns through regardless of name, and overwrite only those
that share a name with one of their output columns.

Text may contain invalid UTF-8 bytes. Language identification and repetition removal process them
as is. Pattern matching, shingling and the tokenizer decode them as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
