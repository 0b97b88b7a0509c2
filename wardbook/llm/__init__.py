"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions; see each operator's docstring for details:

* Null text is treated as an empty string, and input text is never truncated.
* Empty input produces an empty result with the usual schema.
* Operators read only the columns they reference, so other columns can have any name.
* Ties are broken by the smallest id (nulls last), then by the smallest text hash.
"""

from pyspark import cloudpickle

import wardbook

# Pickle this library by value so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(wardbook)
