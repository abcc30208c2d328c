"""barcast: price-series preparation, forecasting and backtesting on Spark.

Every operator takes and returns a DataFrame keyed by series (``symbol``).
Splits, folds, configurations and draws are columns, never driver loops;
scalers and models are tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (pandas UDFs, grouped-map functions)
# to executors by value, so workers need no installed copy of barcast.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
