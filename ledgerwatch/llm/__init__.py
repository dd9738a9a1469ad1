"""Text corpus preparation for language model training, from web archives to packed token sequences.

Operators read documents from the columns ``doc_id`` (an integer) and ``text``, and web pages from ``page_id``,
``url`` and ``html``. Texts are never truncated, regardless of length. The rest of the library does not depend
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
