"""Tree ensembles trained level by level from histograms that Spark aggregates over all training rows.

Each row is cached as about 20 bytes of bin indices, compared with up to a kilobyte of objects in MLlib's learners.
All sums are exact, so models are independent of row order and cluster configuration. The results are MLlib models.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
